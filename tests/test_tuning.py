"""Test the neighbourhood hyperparameter sweep on synthetic ratings."""

from starcast.operators.neighbourhood_tuning import run_parameter_sweep
from tests.helpers import get_final_plan


def test_sweep_looks_up_similarities_by_numeric_id(table):
    users_df = table([("any", 3.0)], "user_id string, average_stars double")
    businesses_df = table([("any", 3.0)], "business_id string, stars double")
    ratings_df = table(
        [
            ("ann", "b", 4.0),
            *((user_id, business_id, 5.0) for user_id in "xyz" for business_id in "ab"),
        ]
    )
    results_df = run_parameter_sweep(
        ratings_df, table([("ann", "a", 4.0)]), users_df, businesses_df, [3], [1]
    )
    assert "business_a:string" not in get_final_plan(results_df)
    assert [(row.from_neighbours, row.rmse) for row in results_df.collect()] == [
        (1, 0.0)
    ] * 2
