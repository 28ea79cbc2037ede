"""Tests for CSV export ingestion and source sampling. The malformed lines are synthetic."""

import gzip
import math

import pytest

from playmart.models.queries import stg_players
from playmart.sources import csv_archive, csv_files, queries, sampling
from playmart.sources.parquet import read_table
from playmart.sources.schemas import CSV_ARCHIVE, RAW_TABLES, REJECTED_LINES
from playmart.storage.files import Folder
from tests.compare import assert_same_rows, fetch_sql_rows

HEADER = "player_id,first_seen_at,country,language,difficulty_selected"


@pytest.fixture
def export(tmp_path):
    def write_csv(filename, *lines):
        table_dir = tmp_path / "exports" / "raw_players"
        table_dir.mkdir(parents=True, exist_ok=True)
        (table_dir / filename).write_bytes("\n".join([HEADER, *lines, ""]).encode())
        return str(table_dir.parent)

    return write_csv


def test_loads_valid_lines_and_rejects_malformed_lines(spark, export, tmp_path):
    lines = [
        '"a,""b""",,"",e\\n, easy\r',
        "",
        'c,"open,US,en,easy',
        "d,1,2",
        f"e,,{'x' * 11},,",
    ]
    target = str(tmp_path / "raw")
    csv_files.load_folder(spark, export("é [1]+%.csv", *lines), target)

    assert stg_players(spark, target).collect() == [
        ('a,"b"', None, "", "e\\n", " easy")
    ]
    reasons = ["blank", "bad_quotes", "bad_field_count", "too_long"]
    assert_same_rows(
        read_table(spark, target, REJECTED_LINES),
        [
            ("raw_players", "é [1]+%.csv", n + 3, reason, lines[n + 1])
            for n, reason in enumerate(reasons)
        ],
    )


@pytest.mark.parametrize("moves_before_the_crash", [0, 3])
def test_load_is_idempotent_after_crash(
    spark, export, tmp_path, monkeypatch, moves_before_the_crash
):
    target = str(tmp_path / "raw")
    original_move = Folder.move
    moves = []

    def move_or_fail(*args):
        if len(moves) == moves_before_the_crash:
            raise OSError("made-up outage")
        moves.append(original_move(*args))

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "move", move_or_fail)
        csv_files.load_folder(spark, export("1.csv", "a,,,,", "a,,,,"), target)
    for _ in range(2):
        csv_files.load_folder(spark, export("2.csv", "b,,,,"), target)
    loaded = read_table(spark, target, "raw_players").select("player_id")
    assert_same_rows(loaded, [("a",), ("a",), ("b",)])


def test_loaded_files_are_not_reopened(spark, export, tmp_path):
    export_dir = export("1.csv")
    target = str(tmp_path / "raw")
    gzip_path = tmp_path / "exports/raw_players/2.csv.gz"
    gzip_path.write_bytes(gzip.compress(f"{HEADER}\na,,,,\n".encode()))
    assert (
        csv_files.load_folder(spark, export_dir, target)
        .filter("status = 'loaded'")
        .count()
        == 1
    )
    gzip_path.write_bytes(b"no longer readable")
    assert csv_files.load_folder(spark, export_dir, target).isEmpty()


def test_line_numbers_are_preserved_across_input_splits(spark, export, setting):
    setting("spark.sql.files.maxPartitionBytes", "2000")
    lines = csv_files.read_lines(spark, export("long.csv", *map(str, range(2, 3000))))
    expected = [(1, HEADER), *((line_no, str(line_no)) for line_no in range(2, 3000))]
    assert_same_rows(lines.select("line_no", "line"), expected)


def test_archived_lines_round_trip_through_files(spark, tangled_source, tmp_path):
    archive = read_table(spark, tangled_source, CSV_ARCHIVE)
    restored = csv_archive.restore_files(
        archive, str(tmp_path / "files"), lines_per_part=16
    )
    assert_same_rows(restored, archive)


def test_sample_contains_ten_percent_of_players_with_all_their_rows(
    spark, large_source
):
    population = fetch_sql_rows(
        large_source,
        """
        SELECT player_id, count(p), count(s), count(e)
        FROM (
            SELECT player_id, 1 AS p FROM raw_players
            UNION ALL BY NAME SELECT player_id, 1 AS s FROM raw_sessions
            UNION ALL BY NAME SELECT player_id, 1 AS e FROM raw_game_events
        )
        WHERE player_id IS NOT NULL
        GROUP BY player_id
        """,
    )
    sample = set(map(tuple, queries.player_sample(spark, large_source).collect()))
    assert sample <= set(population)
    assert abs(len(sample) - 0.1 * len(population)) <= 1.5 * math.sqrt(len(population))


def test_full_sample_copies_all_rows_with_non_null_player_id(
    spark, tangled_source, tmp_path
):
    sampling.write_sample(spark, tangled_source, str(tmp_path), fraction=1)
    for table in RAW_TABLES:
        original = read_table(spark, tangled_source, table.name).dropna(
            subset="player_id"
        )
        assert_same_rows(read_table(spark, tmp_path, table.name), original)


def test_smaller_sample_fraction_yields_subset(spark, small_source):
    def sample_ids(fraction, seed=1):
        players = read_table(spark, small_source, "raw_players")
        sampled_players = players.filter(sampling.is_sampled(fraction, seed))
        return {row.player_id for row in sampled_players.collect()}

    assert set() == sample_ids(0) < sample_ids(0.1) < sample_ids(0.5) < sample_ids(1)
    assert None not in sample_ids(1)
    assert sample_ids(0.5) != sample_ids(0.5, seed=2)
