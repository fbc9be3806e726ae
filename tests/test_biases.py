"""Test fitting user and business biases on synthetic ratings."""

from starcast.operators.baseline import fit_biases
from tests.helpers import assert_rows, capture_executed_plans


def test_iterations_use_numeric_ids_and_share_shuffles(table):
    with capture_executed_plans() as plans:
        mean, user_biases, business_biases = fit_biases(
            table([("ann", "b", 5.0), ("bob", "b", 1.0)])
        )
    iteration_plans = [plan for plan in plans if "_bias" in plan]
    assert 0 < len(iteration_plans) <= 4 and not any(
        "_id:string" in plan for plan in iteration_plans
    )
    assert mean == 3
    assert_rows(user_biases, [("ann", 1 / 3), ("bob", -1 / 3)])
    assert_rows(business_biases, [("b", 0.0)])
