"""Queries for the boosted tree, hybrid and latent factor models."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import hybrid
from starcast.operators.annealing import Annealing
from starcast.operators.evaluation import accuracy_report
from starcast.operators.factors import FactorModel
from starcast.operators.feature_model import FeatureModel, Trainer
from starcast.operators.features import SOCIAL_NUMERIC_COLUMNS
from starcast.operators.ratings import PAIR_KEY
from starcast.queries.common import (
    catalogs,
    target_pairs,
    load_training_ratings,
    load_users_and_businesses,
)
from starcast.sources.scratch import new_scratch_path, stage
from starcast.sources.tables import read_table


def _prepare_trainer(
    spark: SparkSession, folder: str, *, social: bool = False
) -> Trainer:
    ratings = stage(load_training_ratings(spark, folder))
    pairs = target_pairs(spark, folder)
    return Trainer.prepare(
        ratings, catalogs(spark, folder), fill_pairs=pairs, social=social
    )


def boosted_learning_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return training and validation error per boosting round, along with the selected round."""
    return _prepare_trainer(spark, folder).learning_curve()


def boosted_parameter_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the boosted model's cross-validated error for each leaf size and feature fraction."""
    return _prepare_trainer(spark, folder).search()


def boosted_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Train the boosted model and return its feature importances."""
    return _prepare_trainer(spark, folder).fit().feature_importance()


def boosted_tree_table(
    spark: SparkSession, folder: str, table_path: str | None = None
) -> DataFrame:
    """Write the boosted tree nodes to Parquet (a scratch path by default) and read them back."""
    nodes = _prepare_trainer(spark, folder).fit().nodes()
    path = table_path or new_scratch_path(spark, "nodes")
    nodes.write.parquet(path)
    return spark.read.schema(nodes.schema).parquet(path)


def boosted_prediction_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-feature contributions, in stars, to each of the boosted model's predictions."""
    return _prepare_trainer(spark, folder).fit().explain(target_pairs(spark, folder))


def boosted_rate_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Train with learning rate decay and return each round's rate and required and actual gain."""
    _, history = _prepare_trainer(spark, folder).fit_with_annealing(Annealing())
    return history


def boosted_social_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return boosted model predictions using friend and compliment counts as extra features."""
    model = _prepare_trainer(spark, folder, social=True).fit()
    users = model.encoder.users
    predictions = model.predict(target_pairs(spark, folder)).join(
        users, "user_id", "left"
    )
    return predictions.select(*PAIR_KEY, *SOCIAL_NUMERIC_COLUMNS, "prediction").fillna(
        0, SOCIAL_NUMERIC_COLUMNS
    )


def saved_model_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Return the boosted model's predictions before and after saving and reloading it."""
    catalog_tables = catalogs(spark, folder)
    model_folder = new_scratch_path(spark, "model")
    model = Trainer.prepare(
        stage(load_training_ratings(spark, folder)), catalog_tables
    ).fit()
    model.save(model_folder)
    predictions = model.predict(target_pairs(spark, folder)).drop("imputed")
    comparison = FeatureModel.load(model_folder, catalog_tables).predict(
        predictions, "reloaded_prediction"
    )
    return comparison.select(*PAIR_KEY, "imputed", "prediction", "reloaded_prediction")


def hybrid_accuracy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report RMSE and error bands for the neighbourhood model, boosted model and their blend."""
    ratings = stage(load_training_ratings(spark, folder))
    pairs = target_pairs(spark, folder)
    catalog_tables = catalogs(spark, folder)
    targets = read_table(spark, folder, "target_pairs")
    predictions = hybrid.hybrid_predictions(
        ratings, catalog_tables, pairs, fill_pairs=pairs
    )
    return accuracy_report(predictions, targets, hybrid.PREDICTORS)


def hybrid_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Rerank each user's recommended businesses by the hybrid prediction."""
    ratings = stage(load_training_ratings(spark, folder))
    return hybrid.hybrid_recommendations(ratings, catalogs(spark, folder))


def latent_factor_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict ratings by adjusting the baseline with learned user and business latent factors."""
    model = FactorModel.fit(
        load_training_ratings(spark, folder), *load_users_and_businesses(spark, folder)
    )
    return model.predict(target_pairs(spark, folder))
