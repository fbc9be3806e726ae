"""Schemas and readers for the library's Parquet tables."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcast.session import apply_skew_settings

_RATINGS_SCHEMA = "user_id string, business_id string, stars double"
_LINES_SCHEMA = "file_name string, line_no bigint, line_text string"

SCHEMAS = {
    "train_ratings": _RATINGS_SCHEMA,
    "target_pairs": _RATINGS_SCHEMA,
    "stored_scores": "user_id string, business_id string, predictor string, score double",
    "user_profiles": (
        "user_id string, average_stars double, friends array<string>, "
        "compliments map<string, bigint>"
    ),
    "businesses": (
        "business_id string, stars double, review_count bigint, is_open int, "
        "attributes map<string, string>"
    ),
    "checkins": "business_id string, slots map<string, bigint>",
    "rating_feed": f"event_id bigint, {_RATINGS_SCHEMA}, rated_at timestamp_ntz, arrived_at timestamp_ntz",
    "rating_lines": _LINES_SCHEMA,
    "business_lines": _LINES_SCHEMA,
    "user_lines": _LINES_SCHEMA,
    "checkin_lines": _LINES_SCHEMA,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a folder of files.

    All of these tables have skewed keys, so this also applies the skew join settings to the session.
    """
    apply_skew_settings(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from the same folder."""
    return [read_table(spark, folder, name) for name in names]


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from in-memory rows, such as one row per feature.

    Converting through Arrow embeds the data in the query plan, which avoids starting Python workers.
    """
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
