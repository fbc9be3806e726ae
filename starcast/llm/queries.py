"""Predefined corpus queries with production settings. Each takes ``(spark, data_dir)``.

Tokenizer files are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from starcast.llm.decontamination import find_contamination
from starcast.llm.fuzzy_lines import dedup_lines
from starcast.llm.minhash import MinHashSettings, near_duplicate_groups
from starcast.llm.pitman_yor import score_documents
from starcast.llm.quality import QualityNetwork, fit_quality, score_quality
from starcast.llm.sentence_pieces import PieceModel, encode
from starcast.llm.sentence_spans import dedup_spans
from starcast.llm.tables import read_table, tokenizer_path
from starcast.llm.token_counts import count_tokens

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 1024
MIN_QUALITY = 0.3


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability and perplexity, training on 80% of the documents."""
    return score_documents(_read_texts(spark, data_dir), held_out=_fold_id() == 1)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    counts = count_tokens(_read_texts(spark, data_dir), tokenizer_path(BYTE_TOKENIZER))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates of earlier lines, returning each text and its removed line numbers."""
    return dedup_lines(_read_texts(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality score and class. Training excludes ``held_out`` documents."""
    return score_quality(
        _read_texts(spark, data_dir), quality_network(spark, data_dir)
    ).select(
        "doc_id",
        (_fold_id() == 0).alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item ids."""
    report = find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return report.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def sentence_piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    model = PieceModel.load(tokenizer_path(PIECE_TOKENIZER))
    return encode(
        _read_texts(spark, data_dir), model, packed=True, decoded=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates of earlier passages, returning each text and its removed spans."""
    return dedup_spans(_read_texts(spark, data_dir))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents: at least 85% Jaccard similarity on three-word shingles."""
    return near_duplicate_groups(
        _read_texts(spark, data_dir), MinHashSettings(shingle_words=3, min_percent=85)
    )


def quality_network(spark: SparkSession, data_dir: str) -> QualityNetwork:
    """Train the quality classifier on an 80% split of the labels in ``data_dir``."""
    labels = read_table(spark, data_dir, "labels").filter(_fold_id() != 0)
    return fit_quality(_read_texts(spark, data_dir), labels)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _fold_id() -> Column:
    return crc32(col("doc_id").cast("string")) % 5
