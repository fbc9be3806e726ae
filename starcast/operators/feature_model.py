"""The feature-based predictor: training, scoring, persistence and diagnostics."""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, lit

from starcast.operators import trees
from starcast.operators.annealing import Annealing
from starcast.operators.boosting import (
    DEFAULT_SCHEDULE,
    Round,
    Schedule,
    TrainingSet,
    stage_examples,
    best_round,
    best_trees,
    boost,
    deterministic_uniform,
)
from starcast.operators.encoding import Catalogs, FeatureEncoder, FeatureSpace
from starcast.operators.scaling import Scaler
from starcast.session import MAX_CONCURRENT_STEPS, run_concurrently
from starcast.sources import filesystem
from starcast.sources.tables import create_local_dataframe
from starcast.sources.versions import VersionedFolder

# Number of quantile bins per feature. Their boundaries are the candidate split thresholds.
SPLIT_BINS = 128


@dataclass(frozen=True)
class FeatureModel:
    """A boosted tree ensemble and its feature encoder. The first tree is the initial prediction."""

    encoder: FeatureEncoder
    trees: Sequence[trees.Tree]

    def predict(self, pairs: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add ``imputed`` and the unclipped prediction (``output_col``) to rows with both ids."""
        encoded = self.encoder.encode(pairs)
        return encoded.withColumn(
            output_col, trees.prediction(self.trees, "features")
        ).drop("features")

    def explain(self, pairs: DataFrame) -> DataFrame:
        """Add ``base_value``, per-feature ``contributions``, and their sum as ``prediction``."""
        num_features = len(self.encoder.space.names)
        return self.encoder.encode(pairs).select(
            *pairs.columns,
            lit(trees.base_value(self.trees)).alias("base_value"),
            trees.contributions(self.trees, "features", num_features).alias(
                "contributions"
            ),
            trees.prediction(self.trees, "features").alias("prediction"),
        )

    def feature_importance(self) -> DataFrame:
        """Return each feature's fraction of the total split gain (reduction in squared error)."""
        names = self.encoder.space.names
        rows = list(
            zip(
                range(len(names)),
                names,
                trees.compute_feature_importances(self.trees, len(names)),
            )
        )
        schema = "feature_index int, feature_name string, importance double"
        return create_local_dataframe(self._spark, rows, schema)

    def nodes(self) -> DataFrame:
        """Return one row per node of every tree. Thresholds apply to the scaled features."""
        return create_local_dataframe(
            self._spark, list(trees.iter_node_rows(self.trees)), trees.NODE_SCHEMA
        )

    def save(self, model_dir: str) -> None:
        """Save the vocabulary, imputation values, scaler and trees as a new model version.

        Earlier versions are unchanged, and the new one becomes visible only once fully written.
        """
        versions = _get_model_versions(self._spark, model_dir)
        version = versions.next_number()
        path = versions.path(version)
        tree_data = [tree.to_lists() for tree in self.trees]
        filesystem.write_text(self._spark, f"{path}/trees.json", json.dumps(tree_data))
        filesystem.write_text(
            self._spark, f"{path}/features.json", self.encoder.space.to_json()
        )
        versions.mark_complete(version)

    @staticmethod
    def is_saved(spark: SparkSession, model_dir: str) -> bool:
        """Return whether ``model_dir`` contains a complete model version."""
        return _get_model_versions(spark, model_dir).latest() is not None

    @classmethod
    def load(cls, model_dir: str, catalogs: Catalogs) -> "FeatureModel":
        """Load the latest complete model version, ready to score against ``catalogs``."""
        spark = catalogs.users.sparkSession
        versions = _get_model_versions(spark, model_dir)
        version = versions.latest()
        if version is None:
            raise FileNotFoundError(
                f"There is no completely saved model in {model_dir}."
            )
        path = versions.path(version)
        space = FeatureSpace.from_json(
            filesystem.read_text(spark, f"{path}/features.json")
        )
        tree_data = json.loads(filesystem.read_text(spark, f"{path}/trees.json"))
        return cls(
            FeatureEncoder.restore(space, catalogs),
            [*map(trees.Tree.from_lists, tree_data)],
        )

    @property
    def _spark(self) -> SparkSession:
        return self.encoder.users.sparkSession


def _get_model_versions(spark: SparkSession, model_dir: str) -> VersionedFolder:
    return VersionedFolder(spark, model_dir, "version")


@dataclass(frozen=True)
class Trainer:
    """Training ratings encoded as scaled feature vectors, reusable across model fits."""

    encoder: FeatureEncoder
    examples: DataFrame
    # Candidate split thresholds for each scaled feature.
    cuts: Sequence[Sequence[float]]

    @classmethod
    def prepare(
        cls,
        ratings: DataFrame,
        catalogs: Catalogs,
        *,
        fill_pairs: DataFrame | None = None,
        social: bool = False,
    ) -> "Trainer":
        """Encode ratings with one row per pair. They are read several times, so stage them first.

        Imputation values are computed from ``fill_pairs``. It defaults to the ratings, which keeps
        the model independent of the data it will score.
        """
        fill_pairs = ratings if fill_pairs is None else fill_pairs
        encoder = FeatureEncoder.fit(
            catalogs, fill_pairs, social=social
        ).without_nulls()
        counts = encoder.tallies(ratings)
        statistics = sorted(encoder.quartiles(ratings, SPLIT_BINS, counts).collect())
        scaler = Scaler.from_rows(statistics)
        cuts = [
            sorted(
                {
                    scaler.scale_value(value, row.feature_index)
                    for value in row.cuts or []
                }
            )
            for row in statistics
        ]
        encoder = encoder.scaled_by(scaler)
        return cls(encoder, stage_examples(ratings, encoder, cuts, counts), cuts)

    def training_set(
        self, schedule: Schedule, monitored: DataFrame | None = None
    ) -> TrainingSet:
        """Split the examples for ``schedule``. ``monitored`` ratings are an extra evaluation set."""
        if monitored is not None:
            monitored = stage_examples(monitored, self.encoder, self.cuts)
        return TrainingSet.split(self.examples, self.cuts, schedule, monitored)

    def model_of(self, rounds: Sequence[Round]) -> FeatureModel:
        """Return the model from the boosting round with the lowest holdout error."""
        return FeatureModel(self.encoder, best_trees(rounds))

    def fit(self, schedule: Schedule = DEFAULT_SCHEDULE) -> FeatureModel:
        """Train with a constant learning rate."""
        return self.model_of(boost(self.training_set(schedule), schedule))

    def fit_with_annealing(
        self, annealing: Annealing, schedule: Schedule = DEFAULT_SCHEDULE
    ) -> tuple[FeatureModel, DataFrame]:
        """Train with learning rate decay, and return the model and its per-round history."""
        rounds = boost(self.training_set(schedule), schedule, annealing)
        history = annealing.steps([result.holdout_rmse for result in rounds])
        schema = (
            "round_no int, learning_rate double, required_gain double, gain double, "
            "holdout_rmse double"
        )
        return self.model_of(rounds), self._table(history, schema)

    def learning_curve(self, schedule: Schedule = DEFAULT_SCHEDULE) -> DataFrame:
        """Return the training and holdout RMSE after each round, flagging the best round."""
        rounds = boost(self.training_set(schedule), schedule)[1:]
        best_round_no = best_round(rounds) + 1
        rows = [
            (
                round_no,
                result.train_rmse,
                result.holdout_rmse,
                round_no == best_round_no,
            )
            for round_no, result in enumerate(rounds, 1)
        ]
        return self._table(
            rows,
            "round_no int, train_rmse double, holdout_rmse double, is_best boolean",
        )

    def search(
        self,
        leaf_sizes: Sequence[int] = (100, 700),
        feature_percents: Sequence[int] = (50, 100),
        num_folds: int = 3,
        schedule: Schedule = DEFAULT_SCHEDULE,
    ) -> DataFrame:
        """Run a grid search over leaf size and feature percentage, reporting cross-validated RMSE.

        A pair's fold depends only on its ids. Each fold is the evaluation set for a model trained
        on the other folds. All fits share the same examples and run concurrently.
        """
        spark = self.examples.sparkSession
        fold_col = floor(deterministic_uniform("fold", schedule.seed) * num_folds)
        fold_sizes = dict(sorted(self.examples.groupBy(fold_col).count().collect()))

        def split_fold(fold: int) -> TrainingSet:
            train = self.examples.filter(fold_col != fold)
            test = self.examples.filter(fold_col == fold)
            return TrainingSet.split(train, self.cuts, schedule, test)

        datasets = dict(
            zip(
                fold_sizes,
                run_concurrently(
                    spark, *(partial(split_fold, fold) for fold in fold_sizes)
                ),
            )
        )

        def compute_sse(params: tuple[int, int], fold: int) -> float:
            candidate = replace(
                schedule, min_leaf_rows=params[0], feature_share=params[1] / 100
            )
            rounds = boost(
                datasets[fold],
                candidate,
                side_by_side=min(len(runs), MAX_CONCURRENT_STEPS),
            )
            return fold_sizes[fold] * rounds[best_round(rounds)].monitored_rmse ** 2

        grid = sorted(product(leaf_sizes, feature_percents))
        num_pairs = sum(fold_sizes.values())
        runs = list(product(grid, fold_sizes))
        sse = dict(
            zip(
                runs,
                run_concurrently(spark, *(partial(compute_sse, *run) for run in runs)),
            )
        )
        rmse = {
            p: math.sqrt(sum(sse[p, fold] for fold in fold_sizes) / num_pairs)
            for p in grid
        }
        return self._table(
            [(*p, num_pairs, rmse[p], p == min(grid, key=rmse.get)) for p in grid],
            "min_leaf_rows int, feature_percent int, pairs_scored bigint, rmse double, "
            "is_best boolean",
        )

    def _table(self, rows: Sequence[tuple], schema: str) -> DataFrame:
        return create_local_dataframe(self.examples.sparkSession, rows, schema)
