"""End-to-end CLI tests, from synthetic exports to reports."""

import pytest

from playmart.cli import main
from tests.made_up import (
    make_delivery_row,
    event,
    player,
    write_parquet_file,
    write_source,
)


@pytest.fixture
def playmart(spark, capsys):
    def run_cli(*args):
        exit_code = main([str(arg) for arg in args])
        return exit_code, capsys.readouterr().out

    return run_cli


def test_loads_csv_exports_then_builds_and_validates_warehouse(
    spark, playmart, tmp_path
):
    exports_dir = tmp_path / "exports"
    raw_dir = tmp_path / "raw"
    (exports_dir / "raw_players").mkdir(parents=True)
    (exports_dir / "raw_players/1.csv").write_text("header\np,2024-02-05,xx,en,easy\n")
    warehouse_args = ("--source", raw_dir, "--target", tmp_path / "warehouse")

    assert playmart("load-csv", "--exports", exports_dir, "--target", raw_dir)[0] == 0
    assert playmart("run", *warehouse_args, "--select", "retention") == (
        1,
        "retention: missing_input\n",
    )
    assert (
        playmart("run", *warehouse_args, "--select", "staging", "dim_players")[0] == 0
    )
    assert spark.table("marts.dim_players").first().country_code == "XX"
    assert playmart("resume", *warehouse_args) == (0, "")

    exit_code, report = playmart("test", *warehouse_args)
    assert exit_code == 1
    assert "stg_players: failed\n    accepted_values on country_code: 1\n" in report
    assert "retention: skipped" in report


def test_query_on_sample_writes_output(spark, playmart, small_source, tmp_path):
    sample_dir = tmp_path / "sample"
    output_dir = tmp_path / "streaks"
    assert playmart("sample", "--source", small_source, "--target", sample_dir)[0] == 0
    assert (
        playmart(
            "query", "play_streaks", "--source", sample_dir, "--output", output_dir
        )[0]
        == 0
    )
    assert 20 < spark.read.parquet(str(output_dir)).count() < 80


def test_catch_up_is_idempotent(playmart, tmp_path):
    source = write_source(
        tmp_path / "source", player_deliveries=[make_delivery_row(1, 9, player("p"))]
    )
    command = (
        "catch-up",
        "players",
        "--source",
        source,
        "--target",
        tmp_path / "target",
    )
    assert [playmart(*command)[1] for _ in range(2)] == [
        "applied new loads\n",
        "no new loads\n",
    ]


def test_stream_processes_available_files(playmart, tmp_path):
    for day in ("2024-02-05", "2024-02-06"):
        path = tmp_path / f"source/raw_game_events.parquet/{day}.parquet"
        write_parquet_file(path, "raw_game_events", [event(day, "p", day)])
    path_args = ("--source", tmp_path / "source", "--target", tmp_path / "target")
    assert (
        playmart("stream", "player_progress", *path_args, "--files-per-batch", 1)[0]
        == 0
    )
    assert (tmp_path / "target/checkpoint/commits/1").exists()


def test_build_fails_and_skips_models_on_invalid_sources(
    playmart, tangled_source, tmp_path
):
    for _ in range(2):
        exit_code, report = playmart(
            "build", "--source", tangled_source, "--target", tmp_path
        )
        assert (exit_code, report.count("skipped")) == (1, 9)
    (unused_path,) = playmart("unused", "--target", tmp_path)[1].splitlines()
    assert "/sessions_no_overlap/" in unused_path


def test_explain_prints_plans_for_selected_models(playmart, small_source):
    select_args = ("--select", "staging", "retention")
    exit_code, plans = playmart("explain", "--source", small_source, *select_args)
    assert (exit_code, plans.count("== Physical Plan ==")) == (0, 4)


def test_quarantine_reports_outcomes(playmart, tmp_path):
    source = write_source(tmp_path / "source", raw_players=[player("p", country="xx")])
    exit_code, report = playmart(
        "quarantine", "--source", source, "--target", tmp_path / "target"
    )
    assert exit_code == 0 and "bad_value" in report
