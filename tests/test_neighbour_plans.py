from tests.event_log import steps
from yardbook.operators.neighbours import nearest_neighbours


def test_nearest_neighbours_uses_sort_merge_join_without_broadcast(spark, event_log):
    points_df = spark.range(300).selectExpr(
        "id AS owner", "1 AS item", "id * id AS x", "id % 7 AS y"
    )
    with event_log.recording() as tag:
        assert len(nearest_neighbours(points_df, ["x", "y"], 5).collect()) == 1500
    node_names = {
        node["nodeName"] for plan in event_log.plans(tag) for node in steps(plan)
    }
    assert "SortMergeJoin" in node_names and "BroadcastExchange" not in node_names
