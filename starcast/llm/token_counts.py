"""Count tokens per document without materialising the documents' token ids.

A byte-level BPE tokenizer encodes each pre-token independently. A document's token count is
therefore the sum of frequency times token count over its distinct pre-tokens, and the expensive
BPE merges run only once per distinct pre-token in the corpus.

Word frequencies are highly skewed, so the join of frequencies to token counts is split in two. The
most frequent pre-tokens form a bounded lookup table that is joined map-side, in the task that reads
the documents. The rest are rare by construction and go through a regular join.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, octet_length
from tokenizers import Tokenizer

from starcast.functions.numbers import total
from starcast.llm.arrays import offsets_to_row_indices, lookup_indices, iter_text_blocks
from starcast.llm.pretokens import PreTokenizer, special_tokens
from starcast.llm.tables import (
    dedup_by_doc_id,
    select_id_and_text,
    temporary_storage_scope,
)
from starcast.sources.scratch import stage, stage_with_metrics

_BLOCK_BYTES = 2**22
_MAX_FREQUENT_BYTES = 64


def count_tokens(
    docs: DataFrame, tokenizer_file: str, max_frequent_pretokens: int = 2**17
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each document.

    ``tokenizer_file`` is the JSON file of a byte-level BPE tokenizer. No special tokens are added,
    but one that appears in the text counts as a single token. Null and empty texts have no tokens.
    Null and duplicate ids are handled as in ``dedup_by_doc_id``. Up to ``max_frequent_pretokens``
    pre-tokens of at most 64 bytes are sent to every task; this limit does not affect the result.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    specials = special_tokens(tokenizer_json)
    texts = select_id_and_text(dedup_by_doc_id(docs))
    with temporary_storage_scope(docs.sparkSession):
        vocabulary, metrics = stage_with_metrics(
            _with_token_counts(_distinct_pretokens(texts, specials), tokenizer_json),
            all=total("occurrences"),
        )
        # A minimum relative frequency bounds the number of rows to rank, whatever the corpus size.
        is_candidate = col("occurrences") >= metrics["all"] / (
            64 * max(max_frequent_pretokens, 1)
        )
        frequent_pretokens = (
            vocabulary.filter(
                is_candidate & (octet_length("pretoken") <= _MAX_FREQUENT_BYTES)
            )
            .orderBy(desc("occurrences"), "pretoken")
            .limit(max_frequent_pretokens)
        )
        frequencies = stage(
            _count_rare_pretokens(texts, specials, frequent_pretokens.toArrow())
        )
        frequent_totals = frequencies.filter("pretoken IS NULL").select(
            "doc_id", "n_bytes", "amount"
        )
        rare_pretokens = frequencies.join(vocabulary.hint("shuffle_hash"), "pretoken")
        partial_counts = frequent_totals.union(
            rare_pretokens.selectExpr("doc_id", "n_bytes", "amount * pieces")
        )
        totals = partial_counts.groupBy("doc_id").agg(
            F.sum("n_bytes").alias("n_bytes"), F.sum("amount").alias("n_tokens")
        )
        return stage(totals, scoped=False)


def _distinct_pretokens(texts: DataFrame, specials: list[str]) -> DataFrame:
    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pretokenizer = PreTokenizer(specials)
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            values, counts = (
                pretokenizer.split(block["text"])[0].value_counts().flatten()
            )
            yield pa.record_batch(
                {"pretoken": values.cast(pa.string()), "occurrences": counts}
            )

    partial_counts = texts.select("text").mapInArrow(
        count_per_block, "pretoken string, occurrences long"
    )
    return partial_counts.groupBy("pretoken").agg(
        F.sum("occurrences").alias("occurrences")
    )


def _with_token_counts(pretokens: DataFrame, tokenizer_json: str) -> DataFrame:
    def add_token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        for batch in batches:
            strings = batch["pretoken"].to_pylist()
            token_counts = [
                len(tokenizer.encode(string, add_special_tokens=False))
                for string in strings
            ]
            yield batch.append_column("pieces", pa.array(token_counts, pa.int64()))

    return pretokens.mapInArrow(
        add_token_counts, "pretoken string, occurrences long, pieces long"
    )


def _count_rare_pretokens(
    texts: DataFrame, specials: list[str], frequent_pretokens: pa.Table
) -> DataFrame:
    """Count the occurrences (``amount``) of each rare ``pretoken`` in each document.

    Each document also gets one row with a null ``pretoken``, whose ``amount`` is the total token
    count of the document's frequent pre-tokens. Only that row has ``n_bytes`` set.
    """
    lookup_keys = frequent_pretokens["pretoken"].combine_chunks()
    lookup_token_counts = frequent_pretokens["pieces"].to_numpy()

    def count_per_doc(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pretokenizer = PreTokenizer(specials)
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            pretokens, offsets = pretokenizer.split(block["text"])
            dict_encoded = pretokens.cast(pa.string()).dictionary_encode()
            packed_keys = (
                offsets_to_row_indices(offsets) << 32 | dict_encoded.indices.to_numpy()
            )
            packed_keys, frequencies = np.unique(packed_keys, return_counts=True)
            row_indices = packed_keys >> 32
            dict_indices = packed_keys & 0xFFFFFFFF
            match_indices = lookup_indices(dict_encoded.dictionary, lookup_keys)[
                dict_indices
            ]
            is_rare = match_indices < 0
            token_counts = (
                frequencies[~is_rare] * lookup_token_counts[match_indices[~is_rare]]
            )
            frequent_totals = np.bincount(
                row_indices[~is_rare], token_counts, block.num_rows
            ).astype(np.int64)
            n_bytes = pc.binary_length(block["text"]).cast(pa.int64())
            yield _rows(
                block["doc_id"],
                pa.nulls(block.num_rows, pa.string()),
                frequent_totals,
                n_bytes,
            )
            doc_ids = block["doc_id"].take(row_indices[is_rare])
            rare_pretokens = dict_encoded.dictionary.take(dict_indices[is_rare])
            yield _rows(
                doc_ids,
                rare_pretokens,
                frequencies[is_rare],
                pa.nulls(len(doc_ids), pa.int64()),
            )

    return texts.mapInArrow(
        count_per_doc, "doc_id long, pretoken string, amount long, n_bytes long"
    )


def _rows(*columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(list(columns), ["doc_id", "pretoken", "amount", "n_bytes"])
