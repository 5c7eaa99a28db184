"""Tests comparing skew-resistant operators with naive or brute-force reference implementations."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    find_connected_components,
    collect_dicts,
    get_executed_plan,
    collect_sorted_tuples,
)
from yardbook.operators.as_of import SHORT_HISTORY_THRESHOLD, join_as_of
from yardbook.operators.components import connected_components
from yardbook.operators.joins import join_lookup
from yardbook.operators.linear_systems import solve_systems
from yardbook.operators.neighbours import nearest_neighbours
from yardbook.operators.ranking import with_percentile, with_rank
from yardbook.operators.sequences import collapse_to_intervals, with_next
from yardbook.sources.frames import create_local_dataframe

TIMELINE_SCHEMA = "key string, time int, state string"


def make_timeline(seed, size):
    """Generate rows with unique times per key and long runs of the same (possibly null) state."""
    rng, rows = random.Random(seed), []
    for key, count in (("busy", size), ("quiet", 6), ("single", 1)):
        state = None
        for time in sorted(rng.sample(range(-100, 400), count)):
            state = rng.choice([None, "x", "y"]) if rng.random() < 0.3 else state
            rows.append((key, time, state))
    return rows


def test_skew_join_splits_hot_key_with_aggregated_lookup(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "2k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2k")
    df = spark.range(20_000, numPartitions=8).selectExpr(
        "id", "if(id % 20 = 0, id, -1) AS key"
    )
    joined_df = join_lookup(df, df.groupBy("key").count(), ["key"])

    assert "skew=true" in get_executed_plan(joined_df)
    assert collect_sorted_tuples(joined_df.groupBy("count").agg(F.count("*"))) == [
        (1, 1000),
        (19_000, 19_000),
    ]


def test_ranks_and_percentiles_match_window_functions(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["a", None]), rng.randrange(8)) for _ in range(100)]
    df = create_local_dataframe(spark, rows, "league string, points int")
    window = Window.partitionBy("league")

    rank = F.rank().over(window.orderBy(F.desc("points"))).cast("bigint")
    assert_same_rows(
        with_rank(df, ["league"], ["points"], "r"), df.withColumn("r", rank)
    )
    percentile = 100 * F.cume_dist().over(window.orderBy("points"))
    assert_same_rows(
        with_percentile(df, ["league"], "points", "p"), df.withColumn("p", percentile)
    )


@pytest.mark.parametrize("width", [1, 7, 40])
class TestSlicedSequences:
    def test_with_next_matches_lead(self, spark, width):
        df = create_local_dataframe(spark, make_timeline(1, 300), TIMELINE_SCHEMA)
        expected_next = F.lead(F.struct("state")).over(
            Window.partitionBy("key").orderBy("time")
        )
        actual_df = with_next(
            df, ["key"], "time", F.floor(F.col("time") / width), ["state"]
        )
        assert sorted(actual_df.collect()) == sorted(
            df.withColumn("next", expected_next).collect()
        )

    @pytest.mark.parametrize(
        "longest", [40, SHORT_HISTORY_THRESHOLD + 1], ids=["looked_up", "sorted"]
    )
    def test_as_of_join_returns_latest_change(self, spark, width, longest):
        events = make_timeline(2, 300)
        changes = [
            (key, time, str(n))
            for key, time, _ in make_timeline(3, longest)
            for n in range(2)
        ]
        actual_df = join_as_of(
            *(
                create_local_dataframe(spark, rows, TIMELINE_SCHEMA)
                for rows in (events, changes)
            ),
            keys=["key"],
            order="time",
            slices=F.floor(F.col("time") / width),
            values=["state"],
        )

        def get_latest_change(key, time):
            candidates = (
                change[1:]
                for change in changes
                if change[0] == key and change[1] <= time
            )
            return max(candidates, default=(None, None))

        expected = sorted(
            (key, time, *get_latest_change(key, time)) for key, time, _ in events
        )
        flattened_df = actual_df.selectExpr(
            "key", "time", "latest.time AS since", "latest.state"
        )
        assert collect_sorted_tuples(flattened_df) == expected

    def test_collapses_consecutive_states_to_intervals(self, spark, width):
        rows, expected = make_timeline(4, 300), []
        for key, time, state in rows:
            current_interval = (
                expected[-1] if expected and expected[-1][0] == key else None
            )
            if current_interval and current_interval[3] == state:
                current_interval[4] += 1
                continue
            if current_interval:
                current_interval[2] = time
            expected.append([key, time, None, state, 1])

        time_bucket = F.floor(F.col("time") / width)
        actual_df = collapse_to_intervals(
            create_local_dataframe(spark, rows, TIMELINE_SCHEMA),
            ["key"],
            "time",
            time_bucket,
            ["state"],
        )
        assert collect_sorted_tuples(actual_df) == list(map(tuple, expected))


def test_finds_connected_components_spanning_multiple_tasks(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    rng = random.Random(5)
    edges = [(f"chain{n:03d}", f"chain{n + 1:03d}") for n in range(400)]
    edges += [("hub", f"spoke{n}") for n in range(200)]
    edges += [
        tuple(f"n{node}" for node in rng.sample(range(300), 2)) for _ in range(120)
    ]

    actual_df = connected_components(
        create_local_dataframe(spark, [*edges, ("x", "x")], "a string, b string")
    )
    components = actual_df.groupBy("component").agg(F.collect_list("node")).collect()
    assert sorted(
        sorted(nodes) for _, nodes in components
    ) == find_connected_components(edges)
    assert all(component in nodes for component, nodes in components)


@pytest.mark.parametrize("sizes", [(), (1, 2), (4, 30)])
def test_linear_system_solutions_match_numpy(spark, sizes):
    rng = np.random.default_rng(6)
    terms = []
    expected = {}
    for season, size in enumerate(sizes, start=2023):
        edge_weights = np.triu(rng.integers(0, 4, (size, size)), 1)
        matrix = (
            np.diag((edge_weights + edge_weights.T).sum(axis=1) + 2.0)
            - edge_weights
            - edge_weights.T
        )
        constants = rng.normal(0, 50, size)
        for (row, column), weight in np.ndenumerate(matrix):
            constant = constants[row] * (row == column)
            terms.append((season, f"u{row}", f"u{column}", weight, constant))
        for row, value in enumerate(np.linalg.solve(matrix, constants)):
            expected[season, f"u{row}"] = value

    schema = "season int, unknown string, other string, weight double, constant double"
    solution_df = solve_systems(create_local_dataframe(spark, terms, schema))
    assert {
        row[:2]: row[2] for row in collect_sorted_tuples(solution_df)
    } == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize("owners", [1, 3, 150])
def test_nearest_neighbours_match_brute_force(spark, owners):
    rng = np.random.default_rng(owners)
    std_devs = [0, 1, 20, 300, 10**7]
    points = [
        (f"o{owner}", item, *map(int, rng.normal(0, std_devs[owner % 5], 2)))
        for owner in range(owners)
        for item in range(12 if owner == 0 else 2)
    ]
    points_df = create_local_dataframe(
        spark, points, "owner string, item int, x bigint, y bigint"
    )
    matches = collect_dicts(
        nearest_neighbours(points_df, ["x", "y"], 5).orderBy("place")
    )

    coordinates = {point[:2]: np.array(point[2:]) for point in points}
    for (owner, item), query_point in coordinates.items():
        distances = {
            key: np.hypot(*(coordinates[key] - query_point))
            for key in coordinates
            if key[0] != owner
        }
        neighbours = [
            match
            for match in matches
            if (match["owner"], match["item"]) == (owner, item)
        ]
        neighbour_keys = [
            (match["match_owner"], match["match_item"]) for match in neighbours
        ]
        assert len(set(neighbour_keys)) == len(neighbour_keys)
        actual_distances = pytest.approx([match["distance"] for match in neighbours])
        assert [distances[key] for key in neighbour_keys] == actual_distances
        assert sorted(distances.values())[:5] == actual_distances
