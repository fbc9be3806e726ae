"""Corpus table schemas and the conventions shared by all document operators.

A document table requires an integer ``doc_id`` and a ``text`` column. Other columns never affect
the result. Operators that return documents pass them through, except that an output column
overwrites an input column of the same name.
"""

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    lit,
    row_number,
    struct,
    to_json,
)

from starcast.session import override_settings
from starcast.sources.scratch import scratch_scope

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

_EAGER_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read ``<directory>/<name>.parquet``, which may be a single file or a directory of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{directory}/{name}.parquet")


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return coalesce(col(column), lit("")).alias(column)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` cast to long and ``text`` with nulls replaced by the empty string."""
    return docs.select(col("doc_id").cast("long"), text_or_empty())


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    return "_" * (1 + max(map(len, df.columns)))


def dedup_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators that use it as a unique key.

    Rows with a null id are dropped. Among rows with the same id, the one with the lexicographically
    greatest text is kept. Only the ids are shuffled unless duplicates are found.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    sort_keys = desc_nulls_last("text"), to_json(
        struct(*map(_quoted_column, docs.columns))
    )
    rank_col = unused_column_name(docs)
    doc_window = Window.partitionBy("doc_id").orderBy(*sort_keys)
    ranked = docs.withColumn(rank_col, row_number().over(doc_window))
    return ranked.filter(col(rank_col) == 1).drop(rank_col)


def join_by_doc_id(
    docs: DataFrame, values_df: DataFrame, how: str = "left"
) -> tuple[DataFrame, str]:
    """Join documents to (``doc_id``, value) rows that are unique by id.

    Returns the joined DataFrame and the generated name of the value column. Uses a shuffle hash
    join to avoid sorting the texts.
    """
    value_col = unused_column_name(docs)
    return (
        docs.join(
            values_df.toDF("doc_id", value_col).hint("shuffle_hash"), "doc_id", how
        ),
        value_col,
    )


@contextmanager
def temporary_storage_scope(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each step, and staged tables when the context exits.

    Stage a result with ``scoped=False`` if it must outlive the context.
    """
    with override_settings(spark, _EAGER_SHUFFLE_CLEANUP_CONF), scratch_scope(spark):
        yield


def _quoted_column(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")
