"""Edge-case tests for each analytics query, using synthetic rows and hand-computed results."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date
from itertools import count

import pytest

from playmart.analytics import queries
from tests.compare import assert_same_rows
from tests.made_up import at, event, player, session, write_source

MONDAY = date(2024, 2, 5)
TUESDAY = date(2024, 2, 6)
_EVENT_ID_COUNTER = count(1000)


@dataclass
class Example:
    """Query inputs and the ``expected`` values of ``columns`` in result rows matching ``where``."""

    columns: str
    expected: list
    sessions: tuple = ()
    events: tuple = ()
    players: tuple = ()
    where: str = "true"


def expand_timestamp(time):
    """Expand ``10:30`` or ``10:30:01`` to a time on ``MONDAY``, or ``02-06`` to a date in 2024."""
    if time is None or ":" not in time:
        return time and f"2024-{time}"
    return f"{MONDAY} {time}" + ":00" * (len(time) == 5)


def make_timestamp(time):
    return at(expand_timestamp(time))


def play(start, end=None, who="p", platform="pc", name=None):
    return session(
        name or f"s{next(_EVENT_ID_COUNTER)}",
        who,
        expand_timestamp(start),
        expand_timestamp(end),
        platform,
    )


def make_event(name, time="10:00", who="p", **payload):
    return event(
        f"e{next(_EVENT_ID_COUNTER)}", who, expand_timestamp(time), name, **payload
    )


def kills(*times):
    return [make_event("enemy_killed", time) for time in times]


EXAMPLES = {
    queries.event_attribution_audit: Example(
        "outcome events share",
        [
            ("several_sessions", 1, 0.25),
            ("one_session", 2, 0.5),
            ("outside_sessions", 1, 0.25),
        ],
        sessions=[play("10:00", "11:00")] * 2 + [play("11:00", "12:00")],
        events=kills("10:00", "11:00", "12:00", "12:00:00.001"),
    ),
    queries.orphan_event_nearest_session: Example(
        "session_id side gap_seconds",
        [("z", "after", 1800.0), ("a", "before", 1799.5)],
        sessions=[play("10:00", "11:00", name="z"), play("12:00", "13:00", name="a")],
        events=kills("11:00", "11:30", "11:30:00.5"),
    ),
    queries.session_summary_reconciliation: Example(
        "session_id reported_kills counted_kills status",
        [("a", 1, 1, "unknown"), ("b", 1, 0, "lost")],
        sessions=[play("10:00", "11:00", name="a"), play("11:00", "12:00", name="b")],
        events=kills("10:00") * 2
        + [make_event("game_closed", "11:00", total_enemies_killed=1)],
    ),
    queries.mart_reconciliation: Example(
        "session_fact_events event_fact_events sessions_agree events_agree",
        [(2, 1, True, False)],
        sessions=[play("10:00", "11:00"), play("11:00", "12:00")],
        events=kills("11:00"),
    ),
    queries.sessions_merged: Example(
        "span_start_at sessions span_seconds summed_seconds",
        [
            (make_timestamp("10:00"), 3, 7200.0, 7260.0),
            (make_timestamp("12:00:01"), 1, 0.0, 0.0),
        ],
        sessions=[play("10:00", "11:00"), play("11:00", "12:00", platform="ps5")]
        + [play("10:30", "10:31"), play("12:00:01", "12:00:01")],
    ),
    queries.session_overlap_counts: Example(
        "session_start_at overlapping_sessions",
        [
            (make_timestamp("10:00"), 1),
            (make_timestamp("11:00"), 1),
            (make_timestamp("10:59"), 2),
        ],
        sessions=[
            play("10:00", "11:00"),
            play("11:00", "12:00"),
            play("10:59", "11:01"),
        ]
        + [play("12:00", "13:00")],
    ),
    queries.session_end_estimates: Example(
        "session_start_at estimated_end_at",
        [
            (make_timestamp(start), end and make_timestamp(end))
            for start, end in [("10:00", "10:15"), ("10:15", "10:30")]
        ]
        + [
            (make_timestamp("10:30"), make_timestamp("11:00")),
            (make_timestamp("20:00"), None),
        ],
        sessions=[
            play("10:00"),
            play("10:15", "09:00"),
            play("10:30", "03-01"),
            play("20:00"),
        ],
        events=[
            *kills("10:10", "10:20", "11:00", "11:30:01"),
            make_event("game_closed", "10:30"),
        ],
    ),
    queries.player_daily_playtime: Example(
        "player_id play_date play_seconds sessions_started",
        [("p", MONDAY, 3600.0, 2), ("q", MONDAY, 60.0, 1), ("q", TUESDAY, 1.0, 0)],
        sessions=[play("23:00", "02-06"), play("23:10", "23:20")]
        + [session("late", "q", expand_timestamp("23:59"), "2024-02-06 00:00:01")],
    ),
    queries.peak_concurrent_players: Example(
        "hour_start peak_players peak_at players",
        [(make_timestamp("10:00"), 2, make_timestamp("10:45"), 3)],
        sessions=[play("10:00", "10:30"), play("10:10", "10:20")]
        + [play("10:30", "11:00", "q"), play("10:45", "11:00", "r")],
    ),
    queries.shared_account_play: Example(
        "player_id play_seconds shared_seconds",
        [("p", 7200.0, 60.0)],
        sessions=[play("10:00", "11:00"), play("10:59", "12:00", "p", "ps5")]
        + [play("10:00", "11:00", "q"), play("11:00", "12:00", "q", "ps5")],
    ),
    queries.sessions_from_events: Example(
        "visit_no events recorded",
        [(1, 2, True), (2, 1, False)],
        sessions=[play("10:30", "11:00")],
        events=kills("10:00", "10:30", "11:00:00.001"),
    ),
    queries.funnel_ordered: Example(
        "step_no sessions conversion avg_seconds",
        [(1, 1, 1.0, 120.0), (2, 1, 1.0, 0.0), (3, 0, 0.0, None), (4, 0, None, None)],
        sessions=[play("10:00", "11:00")],
        events=[
            make_event("checkpoint_reached", "10:01"),
            make_event("game_started", "10:02"),
        ]
        + [
            make_event("chapter_started", "10:02"),
            make_event("chapter_completed", "10:03"),
        ],
        where="step_no < 5",
    ),
    queries.event_transitions: Example(
        "from_name to_name transitions avg_gap_seconds",
        [("a", "z", 1, 1800.0), ("z", "b", 1, 0.0)],
        events=[
            make_event("a", "10:00"),
            make_event("z", "10:30"),
            make_event("b", "10:30"),
            make_event("c", "11:00:00.001"),
        ],
    ),
    queries.exit_paths: Example(
        "path players players_gone",
        [("b > c > d", 2, 1)],
        events=[
            make_event(name, "10:00", player_id) for name in "abc" for player_id in "pq"
        ]
        + [
            make_event("d", "03-24"),
            make_event("game_closed", "04-01"),
            make_event("d", "03-25", "q"),
        ],
    ),
    queries.active_players_rolling: Example(
        "activity_date dau wau mau",
        [(MONDAY, 1, 1, 1), (date(2024, 2, 11), 1, 2, 2), (date(2024, 2, 12), 1, 1, 2)]
        + [(date(2024, 3, 5), 1, 1, 2), (date(2024, 3, 6), 1, 1, 1)],
        sessions=[
            play("02-05", who="q"),
            *map(play, ["02-11", "02-12", "03-05", "03-06"]),
        ],
    ),
    queries.active_players_cube: Example(
        "week_start platform active_players sessions",
        [(MONDAY, "pc", 1, 1), (MONDAY, "ps5", 1, 1), (MONDAY, None, 1, 2)],
        sessions=[play("02-05"), play("02-11", platform="ps5")],
        where="level IN ('p', 'all')",
    ),
    queries.growth_accounting_weekly: Example(
        "day(week_start) new_players retained_players returning_players lapsed_players",
        [
            (5, 1, 0, 0, 0),
            (12, 0, 1, 0, 0),
            (19, 0, 0, 0, 1),
            (26, 0, 0, 1, 0),
            (4, 0, 0, 0, 1),
        ],
        sessions=[play("02-11"), play("02-12"), play("02-26")],
    ),
    queries.play_streaks: Example(
        "streaks longest_streak_start current_streak_days longest_break_days",
        [(2, date(2024, 4, 1), 2, 3)],
        sessions=[*map(play, ["04-01", "04-02", "04-06", "04-07", "04-08"])],
    ),
    queries.daily_active_anomalies: Example(
        "day(activity_date) active_players baseline_mean baseline_stddev",
        [(20, 0, 1.0, 0.0), (21, 0, 13 / 14, 14**-0.5)],
        sessions=[play(f"02-{day:02d}") for day in range(5, 20)],
        where="is_anomaly",
    ),
    queries.retention_milestones: Example(
        "day_n eligible_players returned_on_day returned_on_or_after",
        [(1, 2, 0, 1), (7, 2, 0, 1), (30, 1, 1, 1)],
        players=[player("p", "2024-03-08"), player("q", "2024-03-09")],
        sessions=[play("04-07"), play("04-08", who="q")],
    ),
    queries.player_survival: Example(
        "lifetime_days at_risk churned censored survival",
        [(0, 3, 1, 1, 2 / 3), (1, 1, 1, 0, 0.0)],
        sessions=[
            play("03-24", who="q"),
            play("03-25", who="r"),
            play("02-05"),
            play("02-06"),
        ],
    ),
    queries.chapter_progression: Example(
        "chapter_id players_started players_completed deaths players_stopped",
        [(1, 2, 0, 0, 1), (2, 1, 1, 0, 0)],
        events=[
            make_event("chapter_started", who=player_id, chapter_id=1)
            for player_id in "pq"
        ]
        + [
            make_event(name, chapter_id=2)
            for name in ("chapter_started", "chapter_completed")
        ]
        + [make_event("player_died", who="q", chapter_id=2)],
    ),
    queries.chapter_first_clears: Example(
        "elapsed_seconds starts deaths",
        [(3600.0, 1, 2)],
        events=[
            make_event("chapter_started", time, chapter_id=1)
            for time in ("10:00", "12:00")
        ]
        + [
            make_event("chapter_completed", time, chapter_id=1)
            for time in ("09:00", "11:00")
        ]
        + [
            make_event("player_died", time, chapter_id=1)
            for time in ("10:00", "11:00", "11:00:01")
        ],
    ),
    queries.death_hotspots: Example(
        "place location share",
        [(1, "z", 0.4), (2, "B", 0.2), (3, "a", 0.2)],
        events=[
            make_event("player_died", chapter_id=1, location=location)
            for location in "zzbaB"
        ],
    ),
    queries.chapter_leaderboard: Example(
        "place player_id achieved_at",
        [
            (1, "r", make_timestamp("09:00")),
            (2, "p", make_timestamp("10:00")),
            (3, "q", make_timestamp("10:00")),
        ],
        events=[
            make_event("chapter_completed", time, player_id, chapter_id=1, score=score)
            for player_id, time, score in [
                ("p", "08:00", 4),
                ("p", "10:00", 5),
                ("q", "10:00", 5),
            ]
            + [("r", "09:00", 5), ("r", "11:00", 5)]
        ],
    ),
    queries.weapon_balance: Example(
        "weapon_type kills median_distance headshot_rate",
        [(None, 5, 3.0, None)],
        events=[
            make_event("enemy_killed", distance_meters=distance)
            for distance in (1, 2, 4, 90, "3")
        ],
    ),
    queries.crafting_material_usage: Example(
        "units crafts wasted_units share_of_crafts",
        [(3, 2, 2, 2 / 3)],
        events=[
            make_event("item_crafted", materials_used=["wood", "wood"], success=False)
        ]
        + [
            make_event("item_crafted", materials_used=["wood"]),
            make_event("item_crafted"),
        ],
    ),
    queries.release_health: Example(
        "crash_rate crash_free_share load_p50_ms load_p95_ms",
        [(0.5, 0.5, 10, 19)],
        events=[make_event("game_started", load_time_ms=ms) for ms in range(1, 21)]
        + [
            make_event("game_closed", reason="crash"),
            make_event("game_closed", who="q", reason="Crash"),
        ],
    ),
    queries.version_adoption: Example(
        "game_version share",
        [("1.10.0", 1.0)],
        events=[make_event("a", version="1.2.0"), make_event("a", version="1.10.0")]
        + [make_event("a", "09:00", version="2.0.0")],
    ),
    queries.crash_recovery: Example(
        "closes soon_back_rate judged_closes never_back_rate",
        [(4, 0.25, 3, 1 / 3)],
        events=[
            make_event(name, time, player_id)
            for player_id, *times in [("p", "10:00", "10:30"), ("q", "03-24", "04-07")]
            + [("r", "02-05", "02-20"), ("s", "03-25", "04-08")]
            for name, time in zip(["game_closed", "game_started"], times)
        ],
    ),
    queries.payload_value_drift: Example(
        "game_version observations distance",
        [("old", 3, 0.25), ("new", 1, 0.75)],
        events=[
            make_event("game_started", version="old", load_time_ms=ms)
            for ms in (1, 2, 3)
        ]
        + [make_event("game_started", version="new", load_time_ms=4)],
    ),
    queries.suspicious_players: Example(
        "kills z_score max_kills_per_minute suspicious",
        [(31, None, 30, False)],
        events=[
            make_event("enemy_killed", time, headshot=True)
            for time in ["10:00:30"] * 15
        ]
        + [
            make_event("enemy_killed", time, headshot=True)
            for time in ["10:01:29"] * 15 + ["10:01:30"]
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the examples concurrently, since query planning dominates their runtime."""

    def run_example(query, example, source_dir):
        tables = example.players, example.sessions, example.events
        table_names = "raw_players", "raw_sessions", "raw_game_events"
        result_df = query(
            spark, write_source(source_dir, **dict(zip(table_names, tables)))
        )
        return (
            result_df.filter(example.where)
            .selectExpr(*example.columns.split())
            .collect()
        )

    with ThreadPoolExecutor(6) as pool:
        return {
            query: pool.submit(
                run_example, query, example, tmp_path_factory.mktemp("example")
            )
            for query, example in EXAMPLES.items()
        }


@pytest.mark.parametrize("query", EXAMPLES, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(results, query):
    assert_same_rows(results[query].result(), EXAMPLES[query].expected)
