"""Test solving for latent factors on synthetic ratings."""

from starcast.operators.factors import FactorSettings, solve_factors
from tests.helpers import assert_rows, sum_operator_metric, collect_sorted_rows


def measure_shuffle_bytes(df):
    exchange_bytes, broadcast_bytes = (
        sum_operator_metric(df, name, "dataSize") for name in ("Exchange", "Broadcast")
    )
    return exchange_bytes - broadcast_bytes


def test_specifying_hot_keys_reduces_shuffle_without_changing_factors(spark):
    residuals = spark.range(0, 8000, numPartitions=4).selectExpr(
        "if(id % 2 = 0, 0, id % 2000) AS user_id",
        "id % 7 AS business_id",
        "sin(id) AS residual",
    )
    factors_sql = "transform(sequence(1, 8), n -> cos(n * id)) AS business_factors"
    business_factors = spark.range(7).selectExpr("id AS business_id", factors_sql)
    default_factors = solve_factors(
        residuals, business_factors, "user", FactorSettings()
    )
    skew_aware_factors = solve_factors(
        residuals, business_factors, "user", FactorSettings(), hot=[0]
    )
    assert_rows(skew_aware_factors, collect_sorted_rows(default_factors))
    assert 2 * measure_shuffle_bytes(skew_aware_factors) < measure_shuffle_bytes(
        default_factors
    )
