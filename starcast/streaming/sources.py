"""File-based streaming sources for the input tables."""

import math

from pyspark.sql import DataFrame, SparkSession

from starcast.session import compute_task_count
from starcast.sources.scratch import new_scratch_path
from starcast.sources.tables import SCHEMAS, read_table
from starcast.streaming.job import StreamJob

# Bounds on input rows per state store partition when replaying a table.
_MIN_STATE_ROWS = 2_000
_MAX_STATE_ROWS = 2_000_000


def stream_table(
    spark: SparkSession,
    landing_folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a landing folder using the schema of ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_folder)


def replay_table(
    job: StreamJob, folder: str, table_name: str, n_batches: int = 2
) -> DataFrame:
    """Replay a whole stored table through a new job in about ``n_batches`` micro-batches."""
    spark = job.spark
    df = read_table(spark, folder, table_name)
    n_rows = df.count()
    landing_folder = new_scratch_path(spark, table_name)
    df.write.option("maxRecordsPerFile", math.ceil(n_rows / n_batches)).parquet(
        landing_folder
    )
    files = spark.read.schema(df.schema).parquet(landing_folder).inputFiles()
    stream_df = stream_table(
        spark, landing_folder, table_name, math.ceil(len(files) / n_batches)
    )
    return job.catch_up(
        stream_df, compute_task_count(spark, n_rows, _MIN_STATE_ROWS, _MAX_STATE_ROWS)
    )
