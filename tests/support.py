"""Shared test helpers for building small tables and comparing results."""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

TABLES = (
    "plays",
    "rosters",
    "schedules",
    "teams",
    "tracking_stats",
    "play_corrections",
    "roster_moves",
    "score_feed",
    "roster_files",
    "export_requests",
)

KICKOFF = datetime(2024, 9, 8, 13, tzinfo=UTC)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def at(seconds: float) -> datetime:
    return KICKOFF + timedelta(seconds=seconds)


def make_play(record_id: int, **values) -> dict:
    """Build a default rushing play, with ``values`` as field overrides."""
    defaults = dict(
        game_id="g1", play_no=record_id, season=2024, week=1, season_type="REG"
    )
    defaults |= dict(
        team="A", player_id="p1", play_type="rush", outcome="carried", yards=4
    )
    defaults |= dict(
        touchdown=0, drive=1, quarter=1, seconds_left=2000, down=1, yards_to_go=10
    )
    defaults |= dict(
        yards_to_goal=70, score_margin=0, played_at=at(0), logged_at=at(30)
    )
    return {"record_id": record_id, **defaults, **values}


def make_game(home: str, away: str, home_score=None, away_score=None, **values) -> dict:
    """Build a 2024 regular-season game, with ``values`` as field overrides."""
    matchup = dict(
        home_team=home, away_team=away, home_score=home_score, away_score=away_score
    )
    row = {"season": 2024, "week": 1, "game_type": "REG", **matchup, **values}
    return {"game_id": f"{row['season']}_{row['week']}_{away}_{home}", **row}


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from dictionaries, filling omitted columns with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def make_plays(num_games: int, plays_per_game: int = 100) -> list[dict]:
    """Build default rushing plays for ``num_games`` games, with the clock running down in each."""
    return [
        make_play(
            g * plays_per_game + n,
            game_id=f"g{g}",
            play_no=n + 1,
            seconds_left=2400 - 2400 * n // plays_per_game,
        )
        for g in range(num_games)
        for n in range(plays_per_game)
    ]


def load(folder: str, table: str) -> list[dict]:
    return pq.read_table(Path(folder, f"{table}.parquet")).to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting only ``columns``."""
    table = _sort_table((df.select(*columns) if columns else df).toArrow())
    return list(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run DuckDB SQL against the Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in (*TABLES, "embeddings"):
            path = Path(folder, f"{table}.parquet")
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{source}'")
        return pa.table(connection.sql(sql))


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so floating-point error cannot reorder rows."""
    exact_keys = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    float_keys = [
        pc.round(column, 6)
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    keys = pa.table(
        {str(position): key for position, key in enumerate(exact_keys + float_keys)}
    )
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )

    def get_dtypes(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).partition(", tz")[0]) for field in table.schema
        ]

    assert get_dtypes(actual) == get_dtypes(expected)
    assert len(actual) == len(expected), "the number of rows differs"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            matches = np.isclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, equal_nan=True
            )
            matches &= np.equal(actual_col.is_null(), expected_col.is_null())
        else:
            both_null = pc.and_(actual_col.is_null(), expected_col.is_null())
            matches = pc.coalesce(
                pc.equal(actual_col, expected_col.cast(actual_col.type)), both_null
            ).to_numpy()
        for row_index in np.flatnonzero(~matches)[:1]:
            row_pair = [
                table.slice(row_index, 1).to_pylist() for table in (actual, expected)
            ]
            raise AssertionError(f"{name} differs: {row_pair[0]} != {row_pair[1]}")


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def get_file_mtimes(folder: str | Path) -> dict[Path, int]:
    """Return the modification time of each non-hidden file under ``folder``, to detect rewrites."""
    files = (path for path in Path(folder).rglob("*") if path.is_file())
    return {
        path: path.stat().st_mtime_ns
        for path in files
        if not path.name.startswith((".", "_"))
    }


def find_connected_components(edges: Iterable[Iterable[str]]) -> list[list[str]]:
    """Return the sorted connected components of the graph defined by ``edges``."""
    component_by_node: dict[str, set[str]] = {}
    for edge in edges:
        components = sorted(
            (component_by_node.setdefault(node, {node}) for node in edge), key=len
        )
        for smaller in components[:-1]:
            if smaller is not components[-1]:
                components[-1].update(smaller)
                component_by_node.update(dict.fromkeys(smaller, components[-1]))
    return sorted(
        sorted(component)
        for component in {id(c): c for c in component_by_node.values()}.values()
    )
