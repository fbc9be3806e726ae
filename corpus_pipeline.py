"""Convert raw documents to token ids: filter by quality, deduplicate, decontaminate and tokenize.

Each stage takes the session, the previous stage's output, and the input table directory. All but
the last return the ``documents`` schema and drop any extra input columns. Null and empty texts are
handled by each stage's underlying operator, and empty input produces empty output. From line
deduplication onward, ``doc_id`` is non-null and unique.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from starcast.llm.decontamination import drop_contaminated, find_contamination
from starcast.llm.fuzzy_lines import dedup_lines
from starcast.llm.minhash import drop_near_duplicates
from starcast.llm.quality import score_quality
from starcast.llm.queries import MIN_QUALITY, PIECE_TOKENIZER, quality_network
from starcast.llm.sentence_pieces import PieceModel, encode
from starcast.llm.tables import read_table, tokenizer_path, temporary_storage_scope
from starcast.sources.scratch import stage

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in ``sf_dir``."""
    scored_df = score_quality(
        docs.select(DOCUMENT_COLUMNS), quality_network(spark, sf_dir)
    )
    return scored_df.filter(col("score") >= MIN_QUALITY).select(DOCUMENT_COLUMNS)


def remove_duplicate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate lines, update ``n_chars``, and drop documents that become blank."""
    deduped_df = dedup_lines(docs.select(DOCUMENT_COLUMNS))
    is_unchanged = col("n_removed") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    filtered_df = deduped_df.filter(is_unchanged | col("text").rlike(r"\S"))
    return filtered_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words are covered by benchmark n-grams."""
    report_df = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return drop_contaminated(docs.select(DOCUMENT_COLUMNS), report_df)


def tokenize_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``n_tokens``, token ``ids``, and the ``text`` decoded from them."""
    model = PieceModel.load(tokenizer_path(PIECE_TOKENIZER))
    return encode(docs, model, decoded=True).withColumnRenamed("decoded", "text")


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_duplicate_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate_documents),
    ("sentencepiece_encoding", tokenize_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back, so
    losing an executor never triggers recomputation of earlier stages.
    """
    docs = read_table(spark, sf_dir, "documents")
    with temporary_storage_scope(spark):
        for stage_number, (_, stage_fn) in enumerate(STAGES, 1):
            docs = stage(
                stage_fn(spark, docs, sf_dir), scoped=stage_number < len(STAGES)
            )
    return docs
