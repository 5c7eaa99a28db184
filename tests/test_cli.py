import pytest
from pyspark.errors import AnalysisException

from tests.support import data_dir, get_file_mtimes
from yardbook.cli import main
from yardbook.streaming.scoreboard import Scoreboard
from yardbook.upkeep.roster_moves import CurrentRoster


@pytest.fixture
def run(spark, monkeypatch):
    """Return a CLI runner that uses the test Spark session and the smallest sample dataset."""
    monkeypatch.delenv("SEASONS", raising=False)
    monkeypatch.delenv("SEASON_TYPE", raising=False)
    return lambda *args: main([*args, f"--data={data_dir('sf0.001')}"])


def export_names(folder):
    return {
        path.parents[1].name.partition("=")[2] + path.suffix
        for path in get_file_mtimes(folder)
    }


def test_export_defaults_to_the_current_regular_season(run, tmp_path, capsys):
    assert run("export", "all", f"--output={tmp_path}") == 0
    names = export_names(tmp_path)
    assert names == {
        "season_data_2025_REG.csv",
        "weekly_data_2025_REG.csv",
        "roster_data_2025.csv",
        "schedule_data_2025.csv",
    }
    report = capsys.readouterr().out
    assert all(text in report for text in (*names, "size_mb", "total_records"))


def test_environment_overrides_flags_and_unknown_flags_are_ignored(
    run, tmp_path, monkeypatch
):
    monkeypatch.setenv("SEASONS", "2024:2023")
    flags = ("--seasons=1999", "--season-type=REG+POST", "--verbose")
    assert run("export", "weekly_stats", f"--output={tmp_path}", *flags) == 0
    assert export_names(tmp_path) == {
        f"weekly_data_{year}_REG+POST.csv" for year in (2023, 2024)
    }


@pytest.mark.parametrize(
    "args",
    [["roster_data", "--seasons=2022:"], ["all", "--season-type=x"], ["injuries"]],
)
def test_invalid_request_exits_with_usage_error(run, tmp_path, args):
    with pytest.raises(SystemExit) as exc_info:
        run("export", *args, f"--output={tmp_path}")
    assert exc_info.value.code == 2
    assert not list(tmp_path.iterdir())


def test_failed_seasons_change_the_exit_status_only_when_strict(run, tmp_path):
    args = (
        "export",
        "roster_data",
        f"--source={tmp_path}/absent",
        f"--output={tmp_path}",
    )
    assert (run(*args), run(*args, "--strict")) == (0, 1)


def test_nonexistent_directory_raises_error(run, tmp_path):
    with pytest.raises(FileNotFoundError):
        main(["reconcile", f"--output={tmp_path}/absent"])
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        main(
            ["stream", "feed_delay", f"--data={tmp_path}/absent", f"--store={tmp_path}"]
        )


def test_dry_run_writes_nothing(run, tmp_path, capsys):
    run("export", "schedule_data", "--dry-run", f"--output={tmp_path}")
    assert "schedule_data_2025.csv" in capsys.readouterr().out
    assert not list(tmp_path.iterdir())


def test_stateful_jobs_persist_tables_in_store_directory(run, spark, tmp_path):
    run("merge", "roster_moves", f"--store={tmp_path}/roster")
    run("stream", "scoreboard", f"--store={tmp_path}/scores")
    assert (
        not CurrentRoster(spark, tmp_path / "roster")
        .read()
        .filter("move_id > 0")
        .isEmpty()
    )
    assert not Scoreboard(spark, tmp_path / "scores").result().isEmpty()


@pytest.mark.parametrize(
    "command",
    [
        "ingest plays",
        "ingest roster_files",
        "restate",
        "fold season_totals --load=first",
        "fold player_sketches --load=first",
    ],
)
def test_maintenance_commands_partition_output_by_season(run, tmp_path, command):
    assert run(*command.split(), f"--store={tmp_path}") == 0
    assert any("season=20" in str(path) for path in get_file_mtimes(tmp_path))


def test_export_from_landed_seasons_matches_source_table_export(
    run, spark, tmp_path, capsys
):
    old_dir, new_dir, diff_dir = (tmp_path / name for name in ("old", "new", "changes"))
    run("export", "schedule_data", f"--output={old_dir}")
    run("land", "schedules", f"--store={tmp_path}/landed")
    run(
        "export",
        "schedule_data",
        f"--source={tmp_path}/landed",
        f"--output={new_dir}",
        "--resume=x",
    )
    main(
        [
            "diff",
            "schedule_data",
            f"--output={new_dir}",
            f"--against={old_dir}",
            f"--save={diff_dir}",
        ]
    )
    assert spark.read.parquet(str(diff_dir)).isEmpty()

    run("export-archive", "--seasons=2006", f"--output={new_dir}")
    capsys.readouterr()
    main(["manifest", "roster_data", f"--output={new_dir}"])
    assert "roster_data_2006.csv" in capsys.readouterr().out


def test_score_command_uses_model_saved_by_train(run, spark, tmp_path):
    run("train", "field_goal", f"--store={tmp_path}/model")
    run("score", "field_goal", f"--store={tmp_path}/model", f"--save={tmp_path}/kicks")
    assert {
        kick.season for kick in spark.read.parquet(f"{tmp_path}/kicks").collect()
    } == {2025}


def test_queries_are_listed_and_run_by_name(run, capsys):
    main(["queries"])
    assert "career_totals" in capsys.readouterr().out
    run("query", "career_totals")
    assert "best_season" in capsys.readouterr().out


def test_single_files_use_export_names_and_can_be_listed_and_audited(
    run, tmp_path, capsys
):
    options = f"--output={tmp_path}", "--single-files"
    assert run("export", "schedule_data", "--seasons=2024:2025", *options) == 0
    output_files = sorted(
        str(path.relative_to(tmp_path)) for path in get_file_mtimes(tmp_path)
    )
    assert output_files == [
        f"schedule_data/schedule_data_{year}.csv" for year in (2024, 2025)
    ]

    capsys.readouterr()
    main(["manifest", "schedule_data", *options])
    run("export", "schedule_data", "--seasons=2023:2024", "--audit", *options)
    report = capsys.readouterr().out
    assert all(text in report for text in (*output_files, "missing", "current"))


def test_rerun_can_be_rolled_back_and_table_layouts_listed(run, tmp_path, capsys):
    for _ in range(2):
        run("export", "schedule_data", f"--output={tmp_path}", "--part-mb=1")
    assert "export_copy=b" in capsys.readouterr().out
    main(
        ["roll-back", "schedule_data", "schedule_data_2025.csv", f"--output={tmp_path}"]
    )
    assert capsys.readouterr().out.endswith("export_copy=a\n")

    run("layouts", "schedules")
    assert "2014" in capsys.readouterr().out
