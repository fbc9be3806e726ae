"""Streaming ingestion of raw rating files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, when

from starcast.operators.ratings import PAIR_KEY
from starcast.session import run_concurrently
from starcast.sources import lines
from starcast.sources.csv_files import parse_rating_lines
from starcast.sources.tables import SCHEMAS
from starcast.streaming.job import StreamJob


class RatingIngest(StreamJob):
    """Appends valid lines from ``lines.stream_lines`` to a table and records per-file statistics.

    Files must arrive atomically (e.g. by rename), since header detection depends on the first line.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.ratings_folder = f"{folder}/ratings"
        self.quarantine_folder = f"{folder}/quarantine"
        schema = (
            "file_name string, line_count bigint, header_lines bigint, accepted_lines bigint, "
            "rejected_lines bigint, mean_stars double"
        )
        self.accounts = self._table("accounts", schema, ["file_name"])

    def apply(self, batch: DataFrame, commit: int) -> None:
        parsed = parse_rating_lines(self._settled(lines.with_positions(batch)))
        ratings = lines.accepted(parsed).select("file_name", *PAIR_KEY, "stars")
        run_concurrently(
            self.spark,
            partial(lines.write_by_file, ratings, self.ratings_folder),
            partial(lines.quarantine, parsed, self.quarantine_folder),
        )
        status_col = col("status")
        status_counts = [
            count_if(status_col == status).alias(f"{status}_lines")
            for status in (lines.HEADER, lines.ACCEPTED, lines.REJECTED)
        ]
        file_stats = parsed.groupBy("file_name").agg(
            count("*").alias("line_count"),
            *status_counts,
            avg(when(status_col == lines.ACCEPTED, col("stars"))).alias("mean_stars"),
        )
        self.accounts.write(commit, file_stats)

    def read(self) -> DataFrame:
        """Return the line counts by status and the mean rating for each ingested file."""
        return self.accounts.read()

    def ratings(self) -> DataFrame:
        """Return the accepted ratings from all ingested files, with their source ``file_name``."""
        schema = f"{SCHEMAS['train_ratings']}, file_name string"
        return self.spark.read.schema(schema).parquet(self.ratings_folder)
