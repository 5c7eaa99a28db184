import pytest

from tests.support import collect_sorted_tuples
from yardbook.operators.linear_systems import solve_systems


def test_variable_names_are_not_shuffled_every_iteration(spark, event_log, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    num_variables, name_bytes = 500, 128
    # A cyclic tridiagonal system where each variable's solution is its index modulo 7.
    terms_df = (
        spark.range(num_variables)
        .selectExpr(
            "id",
            f"explode(array(pmod(id - 1, {num_variables}), id, (id + 1) % {num_variables})) AS link",
        )
        .selectExpr("*", "if(id = link, 6, 1) AS weight", "2024 AS season")
        .selectExpr(
            "*", "sha2(string(id), 512) AS unknown", "sha2(string(link), 512) AS other"
        )
        .selectExpr("*", "weight * (link % 7) AS constant")
    )
    with event_log.shuffled() as shuffle_metrics:
        solution = dict(
            collect_sorted_tuples(solve_systems(terms_df), "unknown", "value")
        )
    assert solution == pytest.approx(
        dict(collect_sorted_tuples(terms_df.selectExpr("unknown", "id % 7"))), abs=1e-9
    )
    assert 0 < shuffle_metrics["bytes"] < 35 * num_variables * name_bytes
