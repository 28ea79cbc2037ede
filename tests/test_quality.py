"""Tests for data quality checks and row quarantine."""

import pytest

from playmart.models.staging import PLAYERS, SESSIONS
from playmart.operators.rows import create_literal_df
from playmart.quality.checks import (
    AcceptedRange,
    AcceptedValues,
    NotNull,
    Relationship,
    Unique,
    count_failures,
)
from playmart.quality.freshness import compute_freshness
from playmart.quality.quarantine import quarantine, quarantine_table_name
from playmart.storage.tables import TableStore
from tests.compare import assert_same_rows
from tests.made_up import at, player, session, write_source


@pytest.fixture
def read(spark):
    items = [("a", -1), ("x", 0), ("x", 5), ("x", 6), (None, None), (None, 3)]
    tables = {
        "items": create_literal_df(spark, items, "code string, n int"),
        "codes": create_literal_df(spark, [("a",), ("a",), (None,)], "id string"),
    }
    return tables.__getitem__


@pytest.mark.parametrize(
    ("check", "failures"),
    [
        (NotNull("code"), [(None, None), (None, 3)]),
        (Unique("code"), [("x", 3)]),
        (AcceptedValues("code", ["a", "X"]), [("x", 3)]),
        (AcceptedRange("n", minimum=0), [("a", -1)]),
        (AcceptedRange("n", maximum=5), [("x", 6)]),
        (AcceptedRange("n", -1, 6, inclusive=False), [("a", -1), ("x", 6)]),
        (Relationship("code", "codes", field="id"), [("x", 0), ("x", 5), ("x", 6)]),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_check_returns_failing_rows_and_matching_count(read, check, failures):
    assert_same_rows(check.failures(read("items"), read), failures)
    failure_counts = count_failures(read, "items", [check]).collect()
    assert failure_counts == [("items", check.name, check.column, len(failures))]


def test_store_all_persists_check_failures(spark, read, tmp_path):
    store = TableStore(spark, tmp_path)
    assert (
        count_failures(read, "items", [Unique("code")], store, store_all=True).first()[
            3
        ]
        == 1
    )
    assert store.read("unique_items_code").collect() == [("x", 3)]


def test_freshness_ignores_future_timestamps(spark):
    feeds = {
        "stale": ["2024-04-06 23:59:59", "2037-01-01"],
        "thin": ["2024-04-07 10:00:00", *["2024-03-31 10:00:00"] * 3],
        "fresh": ["2024-04-07 10:00:00", *["2024-03-31 10:00:00"] * 2],
    }
    feed_dfs = {
        name: create_literal_df(spark, zip(map(at, timestamps)), "at timestamp_ntz")
        for name, timestamps in feeds.items()
    }
    statuses = compute_freshness(feed_dfs, at("2024-04-08")).select(
        "relation", "status"
    )
    assert_same_rows(statuses, [(name, name) for name in feeds])


def test_quarantine_preserves_raw_values_and_is_overwritten_by_next_run(
    spark, tmp_path
):
    players = [
        player("twice"),
        player("twice"),
        player("torn", country="de"),
        player("torn", country="pl"),
        player("odd", country="xx"),
        player("late", first_seen="soon"),
    ]
    sessions = [
        session(name, name, "2024-02-05", "2024-02-06") for name in ("twice", "torn")
    ]
    store = TableStore(spark, tmp_path / "target")
    quarantine(
        write_source(tmp_path / "dirty", raw_players=players, raw_sessions=sessions),
        store,
    )

    assert [row.session_id for row in store.read(SESSIONS.name).collect()] == ["twice"]
    assert (
        store.read(quarantine_table_name(SESSIONS)).first().outcome == "unknown_player"
    )
    assert_same_rows(
        store.read(quarantine_table_name(PLAYERS)).select("raw.*", "outcome"),
        [
            (*players[1], "copy"),
            (*players[2], "conflicting_id"),
            (*players[3], "conflicting_id"),
            (*players[4], "bad_value"),
            (*players[5], "null_value"),
        ],
    )

    quarantine(write_source(tmp_path / "clean", raw_players=players[:1]), store)
    assert store.read(quarantine_table_name(PLAYERS)).isEmpty()
    assert store.read(PLAYERS.name).count() == 1
