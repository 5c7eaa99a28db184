"""Generate a copy of the sample tables with synthetic data quality issues.

Only the constraints that jobs may rely on are preserved: non-null columns, unique ids, and the
guarantee that rows sharing a record, correction, move or message id are exact duplicates.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import TABLES, data_dir

NON_NULL_COLUMNS = {
    "plays": "record_id game_id play_no season week season_type logged_at",
    "rosters": "season",
    "schedules": "game_id season week game_type home_team away_team",
    "teams": "team league",
    "tracking_stats": "season",
    "play_corrections": (
        "correction_id record_id change_type issued_at game_id season week season_type"
    ),
    "roster_moves": "move_id season moved_at reported_at",
    "score_feed": "message_id received_at",
    "roster_files": "file_id season file_name content",
    "export_requests": "request_id dataset",
}
TABLES_WITHOUT_ID = ("rosters", "tracking_stats")
TABLES_WITHOUT_DUPLICATES = ("schedules", "teams", "roster_files", "export_requests")

# Each of these columns gets one hot key, assigned to about 20% of the rows.
SKEWED_COLUMNS = {
    "plays": ("player_id", "game_id"),
    "rosters": ("gsis_id", "espn_id"),
    "roster_moves": ("gsis_id",),
    "play_corrections": ("record_id",),
}


def _make_dirty_table(name: str, table: pa.Table, rng: np.random.Generator) -> pa.Table:
    if name not in TABLES_WITHOUT_ID:
        # Deduplicate by id first. Duplicates are added back after corruption so they stay identical.
        table = table.take(np.unique(table.column(0).to_numpy(), return_index=True)[1])
    num_rows = table.num_rows
    columns = {}
    for position, column in enumerate(table.column_names):
        indices = np.arange(num_rows)
        if position > 0 or name in TABLES_WITHOUT_ID:
            indices = np.where(
                rng.random(num_rows) < 0.03,
                rng.integers(num_rows, size=num_rows),
                indices,
            )
        if column in SKEWED_COLUMNS.get(name, ()):
            indices = np.where(rng.random(num_rows) < 0.2, num_rows // 2, indices)
        null_mask = rng.random(num_rows) < (
            0 if column in NON_NULL_COLUMNS[name].split() else 0.05
        )
        columns[column] = table[column].take(pa.array(indices, mask=null_mask))
    sampled_indices = np.flatnonzero(
        rng.random(num_rows) < (0.9 if name == "teams" else 1)
    )
    duplicate_indices = (
        []
        if name in TABLES_WITHOUT_DUPLICATES
        else rng.integers(num_rows, size=num_rows // 20)
    )
    return pa.table(columns).take(
        rng.permutation([*sampled_indices, *duplicate_indices])
    )


def write_dirty_copy(folder: Path, scale: str = "sf0.01") -> str:
    """Write each dirty table as three part files so it can also be streamed in micro-batches."""
    rng = np.random.default_rng(7)
    for name in TABLES:
        table = _make_dirty_table(
            name, pq.read_table(Path(data_dir(scale), f"{name}.parquet")), rng
        )
        (folder / f"{name}.parquet").mkdir()
        for part, indices in enumerate(np.array_split(np.arange(table.num_rows), 3)):
            pq.write_table(
                table.take(indices), folder / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(folder)
