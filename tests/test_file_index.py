"""Tests for the file index that maps data files to seasons."""

import gzip
from pathlib import Path
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.event_log import steps
from tests.support import collect_dicts, collect_sorted_tuples
from yardbook.sources import files
from yardbook.sources.failures import DATA_ERRORS
from yardbook.sources.file_index import UNREADABLE, FileIndex
from yardbook.sources.layouts import FileFormat
from yardbook.sources.schemas import SCHEDULES, incomplete_columns
from yardbook.sources.seasons import scan_seasons


def write(path, seasons, kind=pa.int32(), extra=(), **options):
    path.parent.mkdir(parents=True, exist_ok=True)
    columns = {"season": pa.array(seasons, kind)} | {
        name: [1] * len(seasons) for name in extra
    }
    pq.write_table(pa.table(columns), path, **options)


def entries(index):
    return {
        Path(entry.pop("file")).stem: entry for entry in collect_dicts(index.entries)
    }


def get_input_file_stems(df):
    return sorted(Path(unquote(uri)).stem for uri in df.inputFiles())


def test_infers_season_range_from_partition_path_or_statistics_with_fallback(
    spark, tmp_path
):
    write(tmp_path / "groups.parquet", [2021, 2019, None, 2023], row_group_size=2)
    write(tmp_path / "doubles.parquet", [2020.0, 2022.0], pa.float64())
    write(tmp_path / "one text.parquet", ["2024", "2024"], pa.string())
    write(tmp_path / "texts.parquet", ["2024", "999", "30"], pa.string())
    write(tmp_path / "bare.parquet", [2024], write_statistics=False)
    write(tmp_path / "huge.parquet", [-(2**40), 2**40], pa.int64())
    actual = entries(FileIndex.of(FileFormat(spark), str(tmp_path)))
    write(
        tmp_path / "by name" / "season=2018" / "named.parquet",
        [2018],
        write_statistics=False,
    )
    actual |= entries(FileIndex.of(FileFormat(spark), str(tmp_path / "by name")))

    assert {
        name: (e["first_season"], e["last_season"]) for name, e in actual.items()
    } == {
        "groups": (2019, 2023),
        "doubles": (2020, 2022),
        "one text": (2024, 2024),
        "texts": (0, 9999),
        "bare": (0, 9999),
        "huge": (-1, 10_000),
        "named": (2018, 2018),
    }
    assert (
        actual["groups"]["layout"]
        == actual["bare"]["layout"]
        != actual["doubles"]["layout"]
    )


def test_season_scan_prunes_files_without_python_operators(spark, tmp_path, event_log):
    for i in range(40):
        write(tmp_path / "in" / f"part {i} {{x}} 100%.parquet", [2000 + i // 2])
    with event_log.recording() as tag:
        df = scan_seasons(spark, tmp_path / "in", 2003)
    assert get_input_file_stems(df) == ["part 6 {x} 100%", "part 7 {x} 100%"]
    assert collect_sorted_tuples(df) == [(2003,)] * 2
    node_names = {
        node["nodeName"] for plan in event_log.plans(tag) for node in steps(plan)
    }
    assert node_names and not any(
        "Python" in name or "Arrow" in name for name in node_names
    )


def test_season_schema_ignores_files_that_span_but_do_not_contain_it(spark, tmp_path):
    write(tmp_path / "around.parquet", [2020, 2021, 2024])
    write(tmp_path / "wider.parquet", [2021, 2022], extra=["yards"])
    index = FileIndex.of(FileFormat(spark), str(tmp_path))

    layouts = index.layouts(range(2019, 2025))
    assert [len(season_layouts) for season_layouts in layouts.values()] == [
        0,
        1,
        2,
        1,
        0,
        1,
    ]
    assert get_input_file_stems(index.scan([2022])) == ["wider"]
    assert incomplete_columns(index.scan([2022])) == []
    assert incomplete_columns(index.scan([2021])) == ["yards"]
    assert (
        index.scan([2023]).columns == ["season", "yards"]
        and index.scan([2023]).isEmpty()
    )


def test_reads_files_with_mismatched_column_types(spark, tmp_path):
    write(tmp_path / "a.parquet", [2023], pa.int32())
    write(tmp_path / "b.parquet", [2023.0, 2024.0], pa.float64())
    assert collect_sorted_tuples(scan_seasons(spark, tmp_path, "2023:2024")) == [
        (2023,),
        (2023,),
        (2024,),
    ]


def test_retries_temporarily_unreadable_file(spark, tmp_path):
    write(tmp_path / "a.parquet", [2023])
    # Simulate a file that has not been fully written yet.
    (tmp_path / "late.parquet").write_text("not there yet")
    index = FileIndex.of(FileFormat(spark), str(tmp_path))
    assert entries(index)["late"]["layout"] == UNREADABLE
    with pytest.raises(DATA_ERRORS, match="late.parquet"):
        index.scan_all()

    write(tmp_path / "late.parquet", [2024], extra=["yards"])
    assert collect_sorted_tuples(index.scan_all()) == [(2023, None), (2024, 1)]


def test_empty_files_return_empty_dataframe_with_schema(spark, tmp_path):
    write(tmp_path / "a.parquet", [])
    df = scan_seasons(spark, tmp_path, 2024)
    assert df.columns == ["season"] and df.isEmpty()


def test_groups_csv_files_by_header(spark, tmp_path, mounted):
    (tmp_path / "plain.csv").write_text("season,note\n2023,é\n")
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(b"season,note\n" + b"2023,x\n" * 20_000)
    )
    (tmp_path / "turned.csv").write_text("note,season\ny,2024\n")
    (tmp_path / "header.csv").write_text("other\n")
    index = FileIndex.of(FileFormat(spark, SCHEDULES), mounted)

    assert sorted(collect_sorted_tuples(index.summary(), "files")) == [(1,), (2,)]
    assert index.scan([2023]).count() == 20_001
    assert collect_sorted_tuples(index.scan([2024])) == [("y", 2024)]


def test_indexes_globs_and_directories_with_special_characters(spark, tmp_path):
    for dir_name in ("plain", "odd [1]"):
        write(tmp_path / dir_name / "games-1.parquet", [2023])
        extra_column_path = tmp_path / dir_name / "games-2.parquet"
        write(extra_column_path, [2024, 2024], extra=["yards"], row_group_size=1)
    write(tmp_path / "plain" / "other.parquet", [2024])
    for source in (tmp_path / "plain" / "games-*.parquet", tmp_path / "odd [1]"):
        df = scan_seasons(spark, source, "2023:2024")
        assert collect_sorted_tuples(df) == [(2023, None), (2024, 1), (2024, 1)]
        assert incomplete_columns(df) == ["yards"]
        index = FileIndex.of(FileFormat(spark), str(source))
        assert collect_sorted_tuples(index.entries, "records") == [(1,), (2,)]


@pytest.mark.parametrize("below", ["", "/not yet/made é"])
def test_resolves_mounted_path_to_underlying_storage(spark, tmp_path, mounted, below):
    _, path = files.resolve_arrow_path(files.to_qualified_uri(spark, mounted + below))
    assert path == f"{tmp_path}{below}"
