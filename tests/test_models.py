"""Tests for mart business rules, using hand-computed expected results."""

from datetime import date

import pytest

from playmart.models import cohorts, daily, queries
from playmart.models.staging import PLAYERS, SESSIONS
from tests.compare import assert_same_rows
from tests.made_up import event, player, session, write_source

ADJACENT_SESSIONS = [
    session("early", "p", "2024-02-05 10:00:00", "2024-02-05 11:00:00"),
    session("late", "p", "2024-02-05 11:00:00", "2024-02-05 12:00:00"),
]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, players=(), sessions=(), events=()):
        tables = {
            "raw_players": players,
            "raw_sessions": sessions,
            "raw_game_events": events,
        }
        return query(spark, write_source(tmp_path, **tables))

    return run_query


def test_staging_normalizes_case_without_trimming_or_dropping_rows(run):
    rows = [
        player(None, "soon", " de", "БЕ", ""),
        player("P", None, None, None, "Hard"),
    ] * 2
    expected = [(None, None, " DE", "бе", ""), ("P", None, None, None, "hard")] * 2
    assert_same_rows(run(queries.stg_players, rows), expected)


def test_player_without_sessions_has_zero_totals_and_null_session_metrics(run):
    (row,) = run(queries.dim_players, [player("p", "2024-04-07 23:59:59")]).collect()
    assert (row.total_sessions, row.total_playtime_minutes, row.active_days) == (
        0,
        0,
        0,
    )
    assert row.avg_session_duration_minutes is row.days_since_last_session is None
    assert row.days_since_first_seen == 1


def test_boundary_event_counts_in_both_sessions_but_is_assigned_to_earlier(run):
    events = [event("e", "p", "2024-02-05 11:00:00")]
    counts_df = run(queries.fct_sessions, [], ADJACENT_SESSIONS, events).select(
        "session_id", "total_events"
    )
    assert_same_rows(counts_df, [("early", 1), ("late", 1)])
    fact_df = run(queries.fct_game_events, [], ADJACENT_SESSIONS, events)
    assert_same_rows(
        fact_df.select("session_id", "seconds_since_session_start"), [("early", 3600)]
    )


def test_event_id_deduplication_prefers_row_matched_to_session(run):
    events = [
        event("e", "p", "2024-02-05 09:00:00", "game_started"),
        event("e", "p", "2024-02-05 11:30:00", "player_died"),
        event(None, "p", "2024-02-05 08:00:00", "item_crafted"),
        event(None, "p", "2024-02-05 08:00:01", "game_closed"),
    ]
    fact_df = run(queries.fct_game_events, [], ADJACENT_SESSIONS, events)
    expected = [("e", "player_died", "late"), (None, "item_crafted", None)]
    assert_same_rows(fact_df.select("event_id", "event_name", "session_id"), expected)


def test_events_per_minute_rounds_half_up_and_is_zero_without_duration(run):
    sessions = [
        session("long", "p", "2024-02-05 10:00:00", "2024-02-05 13:20:00"),
        session("instant", "p", "2024-02-05 10:00:00", "2024-02-05 10:00:00"),
        session("open", "p", "2024-02-05 10:00:00", None),
    ]
    events = [event(f"e{n}", "p", "2024-02-05 10:00:00") for n in range(29)]
    fact_df = run(queries.fct_sessions, [], sessions, events)
    assert_same_rows(
        fact_df.select(
            "session_id", "total_events", "unique_event_types", "events_per_minute"
        ),
        [("long", 29, 1, 0.15), ("instant", 29, 1, 0.0), ("open", 0, None, 0.0)],
    )


def test_daily_active_players_keeps_unknown_players_and_sorts_newest_first_with_nulls_largest(
    run,
):
    sessions = [
        session("1", "p", "2024-02-05 23:30:00", "2024-02-06 00:30:00"),
        session("2", "p", "2024-02-05 10:00:00", "2024-02-05 10:10:00", "PS5"),
        session("3", "stranger", "2024-02-05 10:00:00", "2024-02-05 10:20:00"),
        session("4", "p", "2024-02-07 10:00:00", "2024-02-07 10:05:00"),
        session("5", "p", "unknown", None),
    ]
    mart_df = run(queries.daily_active_players, [player("p")], sessions)
    assert [(*row[:3], row.total_playtime_minutes) for row in mart_df.collect()] == [
        (None, "pc", "US", None),
        (date(2024, 2, 7), "pc", "US", 5),
        (date(2024, 2, 5), "pc", "US", 60),
        (date(2024, 2, 5), "pc", None, 20),
        (date(2024, 2, 5), "ps5", "US", 10),
    ]


def test_reports_can_be_segmented_by_any_player_attribute(spark, tmp_path):
    players = [player("a", language="de"), player("b", country="PL", language="DE")]
    sessions = [session(player_id, player_id, "2024-02-05", None) for player_id in "ab"]
    source = write_source(tmp_path, raw_players=players, raw_sessions=sessions)
    staged_dfs = PLAYERS.read(spark, source), SESSIONS.read(spark, source)
    for build_report in (daily.daily_activity, cohorts.retention_of_whole_cohort):
        by_language_df = build_report(*staged_dfs, segment=["language_code"])
        assert by_language_df.select("language_code", "active_players").collect() == [
            ("de", 2)
        ]


def test_funnel_ignores_step_order_and_counts_empty_sessions(run):
    events = [
        event(f"e{n}", "p", "2024-02-05 10:30:00", "Chapter_Completed")
        for n in range(3)
    ]
    (row,) = run(
        queries.funnel_sessions, [player("p")], ADJACENT_SESSIONS, events
    ).collect()
    assert (row.total_sessions, row.game_started_rate_pct) == (2, 0.0)
    assert (row.chapter_completed_rate_pct, row.avg_chapters_completed) == (50.0, 1.5)


def test_retention_reports_use_different_denominators(run):
    players = [player(player_id) for player_id in "abcd"]
    active = {"06": "ab", "07": "a", "08": "abc"}
    sessions = [
        session(day + player_id, player_id, f"2024-02-{day}", None)
        for day in active
        for player_id in active[day]
    ]
    columns = ("days_since_cohort", "cohort_size", "retention_rate_pct")
    assert_same_rows(
        run(queries.retention, players, sessions).select(*columns), [(2, 2, 50.0)]
    )
    assert_same_rows(
        run(queries.retention_full, players, sessions).select(*columns),
        [(0, 4, 0.0), (1, 4, 50.0), (2, 4, 25.0), (3, 4, 75.0)],
    )


def test_retention_excludes_rates_that_round_to_100_percent(run):
    player_ids = [str(n) for n in range(20_000)]
    sessions = [
        session(None, player_id, f"2024-02-0{5 + offset}", None)
        for offset in range(3)
        for player_id in player_ids[offset:]
    ]
    mart_df = run(queries.retention, map(player, player_ids), sessions)
    assert_same_rows(
        mart_df.select("days_since_cohort", "retention_rate_pct"), [(2, 99.99)]
    )
