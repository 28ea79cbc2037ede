"""Tests that sketch estimates match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from playmart.analytics import queries, sketches
from playmart.specs import spec_sql
from tests.compare import fetch_sql_rows


@pytest.fixture(params=["tangled_source", "large_source"])
def source(request):
    return request.getfixturevalue(request.param)


def test_approx_active_players_within_error_bounds(spark, source):
    sql = f"""
        SELECT grain, period, grouping(platform) = 1, platform, count(DISTINCT player_id)
        FROM (
            SELECT *, date_trunc(grain, session_start_at)::DATE AS period
            FROM ({spec_sql("stg_sessions")}), unnest(['day', 'week', 'month']) AS grains (grain)
            WHERE player_id IS NOT NULL AND session_start_at IS NOT NULL
        )
        GROUP BY grain, period, ROLLUP (platform)
    """
    exact = {row[:-1]: row[-1] for row in fetch_sql_rows(source, sql)}
    rows = queries.approx_active_players(spark, source).collect()
    estimates = {row[:-1]: row[-1] for row in rows}
    assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def test_approx_retention_within_error_bounds(spark, source):
    sql = f"SELECT week_start, list(player_id) FROM ({spec_sql('active_weeks')}) GROUP BY 1"
    active = {week: set(players) for week, players in fetch_sql_rows(source, sql)}
    estimates = {
        row[:2]: row for row in queries.approx_retention(spark, source).collect()
    }
    assert set(estimates) == {
        (a, b) for a in active for b in active if 0 < (b - a).days <= 56
    }
    for (base, later), row in estimates.items():
        intersection = active[base] & active[later]
        union = active[base] | active[later]
        assert row.weeks_apart * 7 == (later - base).days
        assert row.approx_base_players == pytest.approx(
            len(active[base]), rel=0.05, abs=2
        )
        assert abs(row.approx_retained_players - len(intersection)) <= max(
            2, 0.03 * len(union)
        )


def test_approx_session_quantiles_within_error_bounds(spark, source):
    sql = f"""
        SELECT date_trunc('week', session_start_at)::DATE, platform, list(session_duration_minutes)
        FROM ({spec_sql("stg_sessions")})
        WHERE session_duration_minutes >= 0
        GROUP BY ALL
    """
    exact = {row[:2]: sorted(row[2]) for row in fetch_sql_rows(source, sql)}
    estimates = {
        r[:2]: r[2:] for r in queries.approx_session_quantiles(spark, source).collect()
    }
    assert estimates.keys() == exact.keys()
    for group, (session_count, *values) in estimates.items():
        durations = exact[group]
        assert session_count == len(durations) and values == sorted(values)
        for quantile, value in zip((0.5, 0.9, 0.99), values, strict=True):
            assert value in durations
            assert bisect_left(durations, value) / session_count <= quantile + 0.005
            assert bisect_right(durations, value) / session_count >= quantile - 0.005


def test_approx_heavy_hitters_within_error_bounds(spark, source):
    sql = f"""
        SELECT event_at::DATE AS day, player_id, count(), sum(count()) OVER (PARTITION BY day)
        FROM ({spec_sql("stg_game_events")})
        WHERE player_id IS NOT NULL AND event_at IS NOT NULL
        GROUP BY day, player_id
    """
    exact = {row[:2]: row[2:] for row in fetch_sql_rows(source, sql)}
    estimates = {
        row[:2]: row[2:]
        for row in queries.approx_heavy_players(spark, source).collect()
    }
    assert {
        key for key, (count, total) in exact.items() if count >= 0.02 * total
    } <= set(estimates)
    for key, (estimate, daily_total) in estimates.items():
        count, exact_daily_total = exact[key]
        assert daily_total == exact_daily_total
        assert count >= 0.01 * daily_total >= abs(estimate - count)


def test_sketches_stay_compact_and_accurate_at_high_cardinality(spark):
    # A million players in each of two weeks, with 400,000 active in both.
    sessions = spark.range(2_000_000).selectExpr(
        "string(if(id < 1000000, id, id - 400000)) AS player_id",
        "timestamp_ntz '2024-02-05' + make_dt_interval(7 * int(id / 1000000)) AS session_start_at",
        "'pc' AS platform",
    )
    weekly = sketches.build_weekly_player_sketches(sessions)
    daily = sketches.build_daily_player_sketches(sessions)
    assert max(len(row.sketch) for row in weekly.collect() + daily.collect()) < 2**20
    retention = sketches.estimate_retention(weekly).first()
    assert retention.approx_retained_players == pytest.approx(400_000, rel=0.03)
    monthly_row = (
        sketches.estimate_active_players(daily).filter("grain = 'month'").first()
    )
    assert monthly_row.approx_players == pytest.approx(1_600_000, rel=0.05)


def test_finds_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark):
    events = spark.range(500_000).selectExpr(
        "if(id % 50 = 0, 'bot', if(id % 101 = 0, 'keen', string(id))) AS player_id",
        "timestamp_ntz '2024-02-05' AS event_at",
    )
    (row,) = sketches.find_heavy_hitters(events).collect()
    assert (row.player_id, row.approx_events) == ("bot", pytest.approx(10_000, abs=500))
