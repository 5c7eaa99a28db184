"""Drive summaries and expected points by down and field position."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.functions.plays import (
    SNAP_TYPES,
    TURNOVERS,
    has_outcome,
    is_type,
    points_scored,
    total,
)
from yardbook.operators.ranking import keep_min_by
from yardbook.operators.sequences import with_next
from yardbook.sources.frames import create_local_dataframe
from yardbook.sources.scratch import materialize
from yardbook.sources.tables import read_table

ZONE_YARDS = 10


def deduplicate_plays(plays: DataFrame, *columns: Column | str) -> DataFrame:
    """Keep the first snap record per game and play number, selecting the given ``columns``."""
    snaps = plays.filter(is_type(*SNAP_TYPES)).select(
        "game_id", "play_no", "record_id", *columns
    )
    return keep_min_by(snaps, ["game_id", "play_no"], ["record_id"])


def play_number_bucket(play_no: str = "play_no") -> Column:
    """Bucket play numbers into fixed-size ranges; a typical game fits in one bucket."""
    return F.floor(F.col(play_no) / 4096)


def drive_summary(plays: DataFrame) -> DataFrame:
    """Return the play count, yards, starting position and outcome per game, drive and team."""
    outcome = (
        F.when(F.col("touchdown") == 1, "touchdown")
        .when(has_outcome("good"), "field_goal")
        .when(has_outcome("missed"), "missed_kick")
        .when(has_outcome("punted"), "punt")
        .when(has_outcome(*TURNOVERS), "turnover")
        .otherwise("other")
    )
    drive_plays = plays.filter(F.col("drive").isNotNull() & F.col("team").isNotNull())
    return (
        deduplicate_plays(
            drive_plays,
            "drive",
            "team",
            "yards",
            "yards_to_goal",
            outcome.alias("ending"),
        )
        .groupBy("game_id", "drive", "team")
        .agg(
            F.count("*").alias("plays"),
            total("yards").alias("yards"),
            F.min_by("yards_to_goal", "play_no").alias("start_yards_to_goal"),
            F.max_by("ending", "play_no").alias("ending"),
        )
    )


def drive_transitions(plays: DataFrame) -> DataFrame:
    """Count transitions from each ``state`` (down, ten-yard zone) to each ``successor`` or null."""
    valid_plays = plays.filter(
        F.col("drive").isNotNull()
        & F.col("down").between(1, 4)
        & F.col("yards_to_goal").between(1, 99)
    )
    zone = F.ceil(F.col("yards_to_goal") / ZONE_YARDS).cast("int").alias("zone")
    play_states = materialize(
        deduplicate_plays(
            valid_plays, "drive", "down", zone, points_scored().alias("points")
        )
    )
    return (
        with_next(
            play_states,
            ["game_id", "drive"],
            "play_no",
            play_number_bucket(),
            ["down", "zone"],
        )
        .groupBy(
            F.struct("down", "zone").alias("state"), F.col("next").alias("successor")
        )
        .agg(F.count("*").alias("plays"), F.sum("points").alias("points"))
    )


def drive_expected_points(plays: DataFrame) -> DataFrame:
    """Compute the expected points for the rest of a drive from each down and ten-yard zone.

    A state's value is the mean points scored on its plays plus the expected value of the next
    state. Spark aggregates the transitions. With 40 states there are at most 40 x 41 rows
    regardless of input size, so the linear system is solved directly on the driver.
    """
    transitions = drive_transitions(plays).collect()
    state_index = {
        state: i for i, state in enumerate(sorted({row.state for row in transitions}))
    }
    play_counts = np.zeros(len(state_index), np.int64)
    points = np.zeros(len(state_index))
    transition_counts = np.zeros((len(state_index), len(state_index)))
    for row in transitions:
        play_counts[state_index[row.state]] += row.plays
        points[state_index[row.state]] += row.points
        if row.successor is not None:
            transition_counts[state_index[row.state], state_index[row.successor]] = (
                row.plays
            )
    expected_points = np.linalg.solve(np.diag(play_counts) - transition_counts, points)
    rows = [
        (*state, int(play_counts[i]), float(expected_points[i]))
        for state, i in state_index.items()
    ]
    schema = "down int, zone int, plays bigint, expected_points double"
    return create_local_dataframe(plays.sparkSession, rows, schema)


def query_drive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drive's starting position, play count, yards and outcome."""
    return drive_summary(read_table(spark, data_dir, "plays"))


def query_drive_expected_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected points for each down and field zone."""
    return drive_expected_points(read_table(spark, data_dir, "plays"))
