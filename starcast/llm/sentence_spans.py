"""Deduplicate passages across a corpus at sentence granularity.

A span starts at every sentence and extends over the following sentences until it is long enough.
Spans from all documents are grouped by a 128-bit hash of their words. The first occurrence of each
span is kept, and every sentence covered by a later occurrence is removed.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from starcast.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    iter_text_blocks,
)
from starcast.llm.tables import (
    join_by_doc_id,
    dedup_by_doc_id,
    select_id_and_text,
    temporary_storage_scope,
)
from starcast.sources.scratch import stage

# A sentence ends at a newline, a CJK terminator, or terminal punctuation (plus any closing quotes
# and brackets) followed by whitespace. Trailing whitespace is part of the sentence.
_SENTENCE_END = re.compile(r"""[.!?…。！？\n](?:(?<=[。！？\n])|["'”’»)\]]*\s)\s*""")
_BLOCK_BYTES = 2**21
_SPAN_SCHEMA = "high long, low long, doc_id long, start int, end int"


@dataclass(frozen=True)
class SpanSize:
    """Length thresholds for consecutive sentences to form a span.

    A span needs ``sentences`` sentences and ``min_words`` words, so that common phrases do not
    count as duplicates. Reaching ``ample_words`` words is enough regardless of sentence count.
    """

    sentences: int = 3
    min_words: int = 20
    ample_words: int = 30


def dedup_spans(docs: DataFrame, size: SpanSize = SpanSize()) -> DataFrame:
    """Remove duplicate spans from ``text`` and add ``removed_chars`` and ``removed_spans``.

    ``removed_spans`` are disjoint (``start``, ``end``) code point ranges in the original text.
    Spans are compared after normalising whitespace. The first occurrence is the one with the lowest
    ``doc_id``, then position, so duplicates within a document are also removed. Null texts and
    texts too short for a span are unchanged, while an exact duplicate of a longer text becomes
    empty. Null and duplicate ids are handled as in ``dedup_by_doc_id``.
    """
    docs = dedup_by_doc_id(docs)

    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _spans(block, size) for block in iter_text_blocks(batches, _BLOCK_BYTES)
        )

    with temporary_storage_scope(docs.sparkSession):
        spans = stage(select_id_and_text(docs).mapInArrow(hash_spans, _SPAN_SCHEMA))
        hash_cols = ["high", "low"]
        duplicate_hashes = stage(
            spans.groupBy(hash_cols).count().filter("count > 1").select(hash_cols)
        )
        occurrences = stage(
            spans.join(duplicate_hashes.hint("shuffle_hash"), hash_cols)
        )
        first_occurrences = stage(
            occurrences.groupBy(hash_cols).agg(expr("min((doc_id, start)) AS first"))
        )
        duplicates = occurrences.join(
            first_occurrences.hint("shuffle_hash"), hash_cols
        ).filter("(doc_id, start) != first")
        spans_to_remove = duplicates.groupBy("doc_id").agg(
            expr("sort_array(collect_list((start, end))) AS cuts")
        )
        return _remove_spans(docs, stage(spans_to_remove, scoped=False))


def split_sentences(text: str) -> list[str]:
    """Split a text into sentences that concatenate back to the original."""
    ends = [match.end() for match in _SENTENCE_END.finditer(text)]
    return [
        text[start:end]
        for start, end in zip([0, *ends], [*ends, len(text)])
        if start < end
    ]


def _spans(block: pa.RecordBatch, size: SpanSize) -> pa.RecordBatch:
    sentences_by_doc = [split_sentences(text) for text in block["text"].to_pylist()]
    sentences = [
        sentence for doc_sentences in sentences_by_doc for sentence in doc_sentences
    ]
    words_by_sentence = [sentence.split() for sentence in sentences]
    normalised = [" ".join([*words, ""]).encode() for words in words_by_sentence]
    doc_offsets, char_offsets, word_offsets, byte_offsets = map(
        _offsets, (sentences_by_doc, sentences, words_by_sentence, normalised)
    )

    def find_span_ends(min_words: int) -> np.ndarray:
        return np.searchsorted(word_offsets, word_offsets[:-1] + min_words)

    row_indices = offsets_to_row_indices(doc_offsets)
    starts = np.arange(len(sentences))
    candidate_ends = np.maximum(starts + size.sentences, find_span_ends(size.min_words))
    ends = np.minimum(candidate_ends, find_span_ends(size.ample_words))
    in_bounds = ends <= doc_offsets[row_indices + 1]
    row_indices = row_indices[in_bounds]
    starts = starts[in_bounds]
    ends = ends[in_bounds]

    buffer = b"".join(normalised)
    span_slices = map(slice, byte_offsets[starts].tolist(), byte_offsets[ends].tolist())
    digests = np.frombuffer(
        b"".join([xxhash.xxh3_128_digest(buffer[span]) for span in span_slices]), "<i8"
    )
    doc_starts = char_offsets[doc_offsets[row_indices]]
    return pa.record_batch(
        {
            "high": digests[0::2],
            "low": digests[1::2],
            "doc_id": block["doc_id"].take(row_indices),
            "start": (char_offsets[starts] - doc_starts).astype(np.int32),
            "end": (char_offsets[ends] - doc_starts).astype(np.int32),
        }
    )


def _offsets(items: list) -> np.ndarray:
    return lengths_to_offsets(np.fromiter(map(len, items), int))


def _remove_spans(docs: DataFrame, spans_to_remove: DataFrame) -> DataFrame:
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    result_type = pa.struct(
        [
            ("text", pa.string()),
            ("removed_chars", pa.int64()),
            ("removed_spans", spans_type),
        ]
    )

    @arrow_udf(
        "text string, removed_chars long, removed_spans array<struct<start int, end int>>"
    )
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts, spans, strict=True)
        return pa.array(
            [
                _remove_spans_from_text(text.as_py(), doc_spans.as_py() or [])
                for text, doc_spans in rows
            ],
            result_type,
        )

    joined, temp_col = join_by_doc_id(docs, spans_to_remove)
    deduplicated = joined.withColumn(temp_col, remove_spans_udf("text", temp_col))
    return deduplicated.withColumns(
        {name: col(temp_col)[name] for name in result_type.names}
    ).drop(temp_col)


def _remove_spans_from_text(
    text: str | None, spans: list[dict]
) -> tuple[str | None, int, list[dict]]:
    """Remove sorted spans from a text, merging those that overlap or are adjacent.

    Returns the remaining text, the number of characters removed and the merged spans.
    """
    merged = spans[:1]
    for span in spans[1:]:
        if span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    if not merged:
        return text, 0, []
    starts = [0, *(span["end"] for span in merged)]
    ends = [*(span["start"] for span in merged), None]
    remaining_text = "".join(
        text[start:end] for start, end in zip(starts, ends, strict=True)
    )
    return remaining_text, len(text) - len(remaining_text), merged
