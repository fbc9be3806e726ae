"""Recurring retraining job: merge raw deliveries into the stored tables, retrain, and publish."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starcast.operators.checkins import totals_to_checkins
from starcast.operators.encoding import Catalogs
from starcast.operators.hybrid import PREDICTORS, hybrid_predictions
from starcast.operators.ratings import PAIR_KEY
from starcast.plans import jobs
from starcast.plans.deliveries import (
    BusinessCatalog,
    CheckinTotals,
    DeliveryUpsertTable,
)
from starcast.plans.inputs import DataFolder
from starcast.session import run_concurrently
from starcast.sources import filesystem
from starcast.sources.csv_files import parse_rating_lines
from starcast.sources.json_files import parse_user_lines
from starcast.sources.scratch import scratch_scope, stage
from starcast.sources.tables import SCHEMAS

# Subfolders of a delivery folder. Each is optional in any given run.
DELIVERY_KINDS = ("ratings", "users", "businesses", "checkins")


class InputStore:
    """Stores the current ratings, catalogs and check-ins, including all merged deliveries.

    Each table has its own subfolder, with a ``quarantine`` of rejected lines by file name.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        ratings_path, users_path, businesses_path, checkins_path = (
            f"{folder}/{kind}" for kind in DELIVERY_KINDS
        )
        user_schema = "user_id string, average_stars double"
        self.ratings = DeliveryUpsertTable(
            spark, ratings_path, SCHEMAS["train_ratings"], PAIR_KEY, parse_rating_lines
        )
        self.users = DeliveryUpsertTable(
            spark, users_path, user_schema, ["user_id"], parse_user_lines
        )
        self.businesses = BusinessCatalog(spark, businesses_path)
        self.checkins = CheckinTotals(spark, checkins_path)
        self._tables = self.ratings, self.users, self.businesses, self.checkins

    def initialize(self, ratings: DataFrame, catalogs: Catalogs) -> None:
        """Write the initial tables, with one rating per pair, unless already initialized."""
        table_inputs = zip(self._tables, (ratings, *catalogs), strict=True)
        run_concurrently(
            self.spark, *(partial(table.initialize, df) for table, df in table_inputs)
        )

    def merge(self, delivery_folder: str) -> None:
        """Merge the delivered files. Safe to rerun with the same files or after an interruption."""
        paths = (f"{delivery_folder}/{kind}" for kind in DELIVERY_KINDS)
        merge_tasks = [
            partial(table.merge, path)
            for table, path in zip(self._tables, paths, strict=True)
            if filesystem.exists(self.spark, path)
        ]
        run_concurrently(self.spark, *merge_tasks)

    def read(self) -> tuple[DataFrame, Catalogs]:
        """Return the merged ratings and catalogs, staged because training reads them repeatedly."""
        tables = (
            self.ratings.read().select(*PAIR_KEY, "stars"),
            self.users.read(),
            self.businesses.read(),
            totals_to_checkins(self.checkins.read()),
        )
        ratings, *catalogs = run_concurrently(
            self.spark, *(partial(stage, df) for df in tables)
        )
        return ratings, Catalogs(*catalogs)


def create_store(
    spark: SparkSession,
    data_folder: str,
    store_folder: str,
    options: jobs.JobOptions = jobs.DEFAULT_OPTIONS,
) -> jobs.JobResult:
    """Initialize an ``InputStore`` from a data folder's ratings, catalogs and check-ins."""
    data = DataFolder(spark, data_folder, options.layout)
    with scratch_scope(spark):
        ratings, catalogs = run_concurrently(spark, data.ratings, data.catalogs)
        InputStore(spark, store_folder).initialize(ratings, catalogs)
    return jobs.JobResult(None, sorted(data.reports), {})


def run_retraining(
    spark: SparkSession,
    store_folder: str,
    delivery_folder: str,
    target_file: str,
    output_path: str,
    options: jobs.JobOptions = jobs.DEFAULT_OPTIONS,
) -> jobs.JobResult:
    """Merge deliveries into the store, retrain both predictors and write blended predictions.

    A relative ``target_file`` is resolved against the delivery folder. Returned predictions also
    include the model's unscaled input ``features``.
    """
    store = InputStore(spark, store_folder)
    data = DataFolder(spark, delivery_folder)
    with jobs.job_scope(spark, output_path):
        _, targets = run_concurrently(
            spark,
            partial(store.merge, delivery_folder),
            partial(data.targets, target_file),
        )
        ratings, catalogs = store.read()
        predictions = hybrid_predictions(
            ratings,
            catalogs,
            targets.pairs,
            options.schedule,
            fill_pairs=options.fill_pairs(ratings, targets),
            item_weight=options.item_weight,
            with_features=options.return_predictions,
        )
        return jobs.deliver(
            predictions, PREDICTORS, targets.rows, data.reports, output_path, options
        )
