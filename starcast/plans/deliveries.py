"""Stored tables updated incrementally from file deliveries. Every merge is idempotent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, max_by, struct

from starcast.operators.checkins import weekday_totals
from starcast.sources.json_files import parse_business_lines, parse_checkin_lines
from starcast.sources.keyed_table import KeyedTable
from starcast.sources.lines import (
    LineParser,
    accepted,
    load_deliveries,
    quarantine,
    read_lines,
    without_good_text,
)
from starcast.sources.scratch import scratch_scope, stage
from starcast.sources.tables import SCHEMAS


class DeliveryUpsertTable:
    """A table that upserts the latest valid record for each key, replacing the whole stored row.

    Each row records its source ``file_name`` and its ``outcome`` relative to the initial
    table: ``kept``, ``updated`` or ``inserted``.
    """

    subfolder = "rows"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: list[str],
        parser: LineParser,
    ):
        self.spark, self.parse = spark, parser
        self.quarantine_folder = f"{folder}/quarantine"
        schema = f"{schema}, outcome string, file_name string"
        self.table = KeyedTable(spark, f"{folder}/{self.subfolder}", schema, key)

    def initialize(self, df: DataFrame) -> None:
        """Write the initial rows, unless already initialized."""
        lineage_cols = {"outcome": lit("kept"), "file_name": lit(None).cast("string")}
        self.table.initialize(df.withColumns(lineage_cols))

    def merge(self, delivery_folder: str) -> None:
        """Upsert a folder of delivered files. Files whose names sort later take precedence."""
        commit = self.table.next_commit()
        key = self.table.key
        payload = struct(
            [name for name in self.table.columns if name not in (*key, "outcome")]
        )
        with scratch_scope(self.spark):
            incoming = load_deliveries(
                self.spark, delivery_folder, self.parse, self.quarantine_folder
            )
            existing = self.table.lookup(incoming, before=commit).selectExpr(
                *key, "outcome AS stored_outcome", "file_name AS stored_file"
            )
            upserts = (
                incoming.groupBy(key)
                .agg(max_by(payload, struct("file_name", "position")).alias("last"))
                .select(*key, "last.*")
                .join(existing, key, "left")
                .filter("stored_file IS NULL OR file_name >= stored_file")
            )
            outcome = expr("if(stored_outcome != 'inserted', 'updated', 'inserted')")
            self.table.write(commit, upserts.withColumn("outcome", outcome))

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self.table.read()


class BusinessCatalog(DeliveryUpsertTable):
    """The business catalog, updated from JSON-lines files."""

    subfolder = "businesses"

    def __init__(self, spark: SparkSession, folder: str):
        schema = SCHEMAS["businesses"]
        super().__init__(spark, folder, schema, ["business_id"], parse_business_lines)


class CheckinTotals:
    """Check-in counts by business and weekday: the ``total`` and those ``added`` by deliveries."""

    KEY = ["business_id", "weekday"]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.quarantine_folder = f"{folder}/quarantine"
        schema = "business_id string, weekday int, added bigint, total bigint"
        self.totals = KeyedTable(spark, f"{folder}/totals", schema, self.KEY)
        self.merged_files = KeyedTable(
            spark, f"{folder}/files", "file_name string", ["file_name"]
        )

    def initialize(self, checkins: DataFrame) -> None:
        """Write the initial check-in totals, unless already initialized."""
        self.totals.initialize(weekday_totals(checkins).selectExpr("*", "0L AS added"))

    def merge(self, delivery_folder: str) -> None:
        """Add check-ins from a folder of JSON-lines files, skipping file names already merged.

        The file names are committed last. Until then the new totals are not visible to readers,
        and a retry recomputes them from the same snapshot.
        """
        commit = self.merged_files.next_commit()
        unprocessed_lines = read_lines(self.spark, delivery_folder).join(
            self.merged_files.read(before=commit), "file_name", "left_anti"
        )
        with scratch_scope(self.spark):
            parsed = stage(without_good_text(parse_checkin_lines(unprocessed_lines)))
            quarantine(parsed, self.quarantine_folder)
            updated_totals = (
                weekday_totals(accepted(parsed))
                .withColumnRenamed("total", "visits")
                .join(self.totals.read(before=commit), self.KEY, "left")
                .fillna(0, ["added", "total"])
                .selectExpr(
                    *self.KEY, "added + visits AS added", "total + visits AS total"
                )
            )
            self.totals.write(commit, updated_totals)
            self.merged_files.write(commit, parsed.select("file_name").distinct())

    def read(self) -> DataFrame:
        """Return the totals as of the last completed merge."""
        return self.totals.read(before=self.merged_files.next_commit())
