"""Streaming jobs that score requested user-business pairs with pretrained models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from starcast.operators.boosting import DEFAULT_SCHEDULE, Schedule
from starcast.operators.encoding import Catalogs
from starcast.operators.feature_model import FeatureModel, Trainer
from starcast.operators.hybrid import HybridModel
from starcast.operators.neighbourhood import NeighbourhoodModel
from starcast.operators.ratings import PAIR_KEY, get_distinct_pairs, drop_null_ids
from starcast.session import run_concurrently
from starcast.sources.scratch import stage
from starcast.streaming.job import StreamJob


class NeighbourhoodScoring(StreamJob):
    """Maintains one neighbourhood prediction and a ``requests`` count per pair."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, model: NeighbourhoodModel):
        super().__init__(spark, folder)
        self.model = model.for_serving()
        schema = "user_id string, business_id string, prediction double, path string, requests bigint"
        self.predictions = self._table("predictions", schema, PAIR_KEY)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            drop_null_ids(stream_df).groupBy(PAIR_KEY).agg(count("*").alias("requests"))
        )

    def apply(self, batch_df: DataFrame, commit_id: int) -> None:
        pairs_df = self._settled(batch_df)
        self.predictions.write(
            commit_id, self.model.predict(pairs_df).join(pairs_df, PAIR_KEY)
        )

    def read(self) -> DataFrame:
        return self.predictions.read()


class HybridScoring(StreamJob):
    """Maintains one hybrid prediction per pair, skipping pairs that are already scored."""

    def __init__(self, spark: SparkSession, folder: str, model: HybridModel):
        super().__init__(spark, folder)
        self.model = model
        schema = (
            "user_id string, business_id string, cf_prediction double, model_prediction double, "
            "prediction double"
        )
        self.predictions = self._table("predictions", schema, PAIR_KEY)

    @classmethod
    def prepare(
        cls,
        folder: str,
        ratings_df: DataFrame,
        catalogs: Catalogs,
        schedule: Schedule = DEFAULT_SCHEDULE,
    ) -> "HybridScoring":
        """Create the job from staged ratings with one row per pair.

        The boosted model is trained and saved in ``folder`` on the first run and loaded on later
        runs, so predictions are identical across restarts.
        """
        spark = ratings_df.sparkSession
        model_folder = f"{folder}/model"

        def load_or_train_feature_model() -> FeatureModel:
            if FeatureModel.is_saved(spark, model_folder):
                return FeatureModel.load(model_folder, catalogs)
            model = Trainer.prepare(ratings_df, catalogs).fit(schedule)
            model.save(model_folder)
            return model

        neighbourhood_model, feature_model = run_concurrently(
            spark,
            lambda: NeighbourhoodModel.fit(
                ratings_df, catalogs.users, catalogs.businesses
            ),
            load_or_train_feature_model,
        )
        return cls(
            spark, folder, HybridModel(neighbourhood_model.for_serving(), feature_model)
        )

    def apply(self, batch_df: DataFrame, commit_id: int) -> None:
        pairs_df = get_distinct_pairs(self._settled(batch_df.select(PAIR_KEY)))
        unscored_df = pairs_df.join(
            self.predictions.read(before=commit_id), PAIR_KEY, "left_anti"
        )
        self.predictions.write(commit_id, self.model.predict(stage(unscored_df)))

    def read(self) -> DataFrame:
        return self.predictions.read()
