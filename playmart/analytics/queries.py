"""Predefined reports on a source directory, for the period in :mod:`playmart.period`."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from playmart.analytics import (
    audits,
    chapters,
    engagement,
    gameplay,
    journeys,
    lifetimes,
    payloads,
    playtime,
    repairs,
    sketches,
    versions,
    visits,
)
from playmart.models.staging import EVENTS, PLAYERS, SESSIONS
from playmart.period import LAST_DAY, LAUNCH_DAY
from playmart.plans.scratch import build_scratch_warehouse
from playmart.quality.suites import PLATFORMS
from playmart.storage.scratch import create_scratch_store


def event_attribution_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count the events per day that match one session, multiple sessions or none.

    An increase in unattributed events indicates missing sessions.
    """
    return audits.count_attribution_outcomes(
        SESSIONS.read(spark, source), EVENTS.read(spark, source)
    )


def orphan_event_nearest_session(spark: SparkSession, source: str) -> DataFrame:
    """Find events that match no session, along with the nearest session.

    Small gaps suggest imprecise session boundaries; large ones, a missing session or clock skew.
    """
    sessions = SESSIONS.read(spark, source)
    events = EVENTS.read(spark, source)
    return audits.find_orphan_events(sessions, events)


def session_summary_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile the totals reported at session close with the events received.

    Client-reported totals are the only way to detect events lost in transit.
    """
    return audits.reconcile_session_totals(
        SESSIONS.read(spark, source), EVENTS.read(spark, source)
    )


def mart_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Compare daily session and event totals across the marts.

    Helps explain discrepancies between dashboards.
    """
    marts = [
        "fct_sessions",
        "fct_game_events",
        "daily_active_players",
        "funnel_sessions",
    ]
    return audits.mart_totals_by_day(build_scratch_warehouse(spark, source, marts).read)


def sessions_merged(spark: SparkSession, source: str) -> DataFrame:
    """Merge overlapping sessions into disjoint intervals.

    The resulting durations can be summed without double counting.
    """
    return playtime.merge_session_intervals(SESSIONS.read(spark, source))


def session_overlap_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return overlapping sessions with their overlap counts, without enumerating the pairs."""
    return repairs.count_session_overlaps(SESSIONS.read(spark, source))


def session_end_estimates(spark: SparkSession, source: str) -> DataFrame:
    """Estimate end times from events for sessions with a missing or invalid end.

    Recovers playtime that would otherwise be lost to crashes and clock skew.
    """
    return repairs.estimate_session_ends(
        SESSIONS.read(spark, source), EVENTS.read(spark, source)
    )


def player_daily_playtime(spark: SparkSession, source: str) -> DataFrame:
    """Compute actual playtime per player and calendar day.

    Unlike the marts, this splits sessions at midnight and counts overlaps once.
    """
    return playtime.compute_daily_playtime(SESSIONS.read(spark, source))


def peak_concurrent_players(spark: SparkSession, source: str) -> DataFrame:
    """Compute peak concurrent players per platform and hour.

    Online services must be sized for peak concurrency, not for the daily total.
    """
    return playtime.compute_peak_concurrency(SESSIONS.read(spark, source))


def shared_account_play(spark: SparkSession, source: str) -> DataFrame:
    """Find accounts that were online on both platforms at once, with the overlap duration."""
    return playtime.detect_shared_accounts(SESSIONS.read(spark, source), PLATFORMS)


def sessions_from_events(spark: SparkSession, source: str) -> DataFrame:
    """Sessionize events into visits and flag whether each matches a recorded session.

    Unrecorded visits are activity missing from all session-based reports.
    """
    return visits.reconcile_visits_with_sessions(
        SESSIONS.read(spark, source), EVENTS.read(spark, source)
    )


def funnel_ordered(spark: SparkSession, source: str) -> DataFrame:
    """Build the session funnel, requiring its steps to occur in order.

    Shows where players drop off and how long each step takes.
    """
    return journeys.build_ordered_funnel(
        SESSIONS.read(spark, source), EVENTS.read(spark, source)
    )


def event_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Summarize the transitions between consecutive events and their timing.

    Shows the gameplay loop that players actually follow.
    """
    return journeys.transitions(EVENTS.read(spark, source))


def exit_paths(spark: SparkSession, source: str) -> DataFrame:
    """Summarize players' last three events and how many players churned after each path.

    Identifies the points at which players abandon the game.
    """
    return journeys.compute_exit_paths(EVENTS.read(spark, source), LAST_DAY)


def active_players_rolling(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily, 7-day and 30-day active players, and stickiness.

    The longer windows distinguish a stable player base from one with high turnover.
    """
    return engagement.count_rolling_active_players(SESSIONS.read(spark, source))


def active_players_cube(spark: SparkSession, source: str) -> DataFrame:
    """Count weekly active players for every combination of platform, country and difficulty.

    Distinct counts are not additive, so each subtotal must be computed separately.
    """
    return engagement.build_weekly_cube(
        PLAYERS.read(spark, source), SESSIONS.read(spark, source)
    )


def growth_accounting_weekly(spark: SparkSession, source: str) -> DataFrame:
    """Count new, retained, returning and lapsed players per week.

    Shows whether a change in active players comes from acquisition or retention.
    """
    return engagement.compute_growth_accounting(SESSIONS.read(spark, source))


def play_streaks(spark: SparkSession, source: str) -> DataFrame:
    """Compute each player's streaks of consecutive active days.

    Streaks identify habitual players.
    """
    return engagement.streaks(SESSIONS.read(spark, source), LAST_DAY)


def daily_active_anomalies(spark: SparkSession, source: str) -> DataFrame:
    """Detect days when a platform's active players deviate sharply from the prior two weeks.

    An anomaly indicates an outage, a campaign or missing data.
    """
    first_day_with_baseline = LAUNCH_DAY + timedelta(weeks=2)
    sessions = SESSIONS.read(spark, source)
    return engagement.detect_activity_anomalies(
        sessions, first_day_with_baseline, LAST_DAY
    )


def retention_milestones(spark: SparkSession, source: str) -> DataFrame:
    """Compute day 1, 7 and 30 retention per weekly cohort.

    Players too new to reach a milestone are excluded to avoid understating recent cohorts.
    """
    players = PLAYERS.read(spark, source)
    sessions = SESSIONS.read(spark, source)
    return lifetimes.compute_retention_milestones(players, sessions, LAST_DAY)


def player_survival(spark: SparkSession, source: str) -> DataFrame:
    """Compute player lifetime survival curves by difficulty.

    Players who are still active are right-censored rather than counted as churned.
    """
    players = PLAYERS.read(spark, source)
    sessions = SESSIONS.read(spark, source)
    return lifetimes.compute_survival_curves(players, sessions, LAUNCH_DAY, LAST_DAY)


def chapter_progression(spark: SparkSession, source: str) -> DataFrame:
    """Compute starts, completions, deaths and drop-off per chapter and difficulty.

    Shows designers which chapters block progression.
    """
    return chapters.compute_chapter_progression(
        PLAYERS.read(spark, source), EVENTS.read(spark, source)
    )


def chapter_first_clears(spark: SparkSession, source: str) -> DataFrame:
    """Measure the effort each player needed to complete each chapter for the first time.

    Replays are excluded because they understate a chapter's difficulty.
    """
    return chapters.compute_first_completions(EVENTS.read(spark, source))


def death_hotspots(spark: SparkSession, source: str) -> DataFrame:
    """Find the three locations with the most deaths in each chapter.

    These are the first places to review when tuning a chapter.
    """
    return chapters.find_death_hotspots(EVENTS.read(spark, source))


def chapter_leaderboard(spark: SparkSession, source: str) -> DataFrame:
    """Rank the top ten players per chapter and platform.

    Each player appears once, regardless of replays.
    """
    return chapters.build_leaderboard(EVENTS.read(spark, source))


def weapon_balance(spark: SparkSession, source: str) -> DataFrame:
    """Compare weapons by usage, damage, range, headshots and stealth kills.

    Identifies weapons that dominate others of the same type.
    """
    return gameplay.compute_weapon_stats(EVENTS.read(spark, source))


def crafting_material_usage(spark: SparkSession, source: str) -> DataFrame:
    """Compute the materials used and wasted per crafted item.

    Shows how much of each material the game needs to supply.
    """
    return gameplay.compute_material_usage(EVENTS.read(spark, source))


def release_health(spark: SparkSession, source: str) -> DataFrame:
    """Summarize crashes and load times per game version and platform.

    Used to decide whether to halt or continue a rollout.
    """
    return versions.compute_release_health(EVENTS.read(spark, source))


def version_adoption(spark: SparkSession, source: str) -> DataFrame:
    """Compute each game version's share of daily players, to track a rollout."""
    return versions.compute_version_adoption(EVENTS.read(spark, source))


def crash_recovery(spark: SparkSession, source: str) -> DataFrame:
    """Compare relaunch rates after crashes with those for other close reasons.

    Quantifies the impact of crashes on player churn.
    """
    return versions.compute_relaunch_rates(EVENTS.read(spark, source), LAST_DAY)


def payload_value_drift(spark: SparkSession, source: str) -> DataFrame:
    """Measure drift in each game version's numeric payload fields against all versions.

    A unit change could otherwise be mistaken for a change in player behaviour.
    """
    return versions.compute_value_drift(EVENTS.read(spark, source))


def suspicious_players(spark: SparkSession, source: str) -> DataFrame:
    """Screen players for improbable headshot rates and kill bursts.

    The results are candidates for review, not proof of cheating.
    """
    return gameplay.flag_suspected_cheaters(EVENTS.read(spark, source))


def event_payload_tables(spark: SparkSession, source: str) -> DataFrame:
    """Write one typed table per event name, and profile the fields of each.

    Analysts can then use columns instead of parsing JSON in every query.
    """
    store = create_scratch_store(spark, "payloads")
    payloads.write_typed_tables(EVENTS.read(spark, source), store)
    return payloads.profile_typed_tables(store)


def payload_schema_drift(spark: SparkSession, source: str) -> DataFrame:
    """Report the payload keys and types that each game version sends.

    A field whose name or type changed would otherwise silently become null.
    """
    return payloads.detect_schema_drift(EVENTS.read(spark, source))


def approx_active_players(spark: SparkSession, source: str) -> DataFrame:
    """Estimate daily, weekly and monthly active players from stored daily sketches.

    Any period can then be queried from kilobytes of sketches without rescanning the sessions.
    """
    daily = sketches.build_daily_player_sketches(SESSIONS.read(spark, source))
    return sketches.estimate_active_players(
        create_scratch_store(spark, "sketches").save("daily", daily)
    )


def approx_retention(spark: SparkSession, source: str) -> DataFrame:
    """Estimate week-to-week retention from stored weekly sketches.

    Intersecting sketches avoids a self-join over all players.
    """
    weekly = sketches.build_weekly_player_sketches(SESSIONS.read(spark, source))
    return sketches.estimate_retention(
        create_scratch_store(spark, "sketches").save("weekly", weekly)
    )


def approx_session_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate median and tail session durations per week and platform.

    Unlike the mean, quantiles are robust to outliers such as a session that ends in 2099.
    """
    return sketches.estimate_session_length_quantiles(SESSIONS.read(spark, source))


def approx_heavy_players(spark: SparkSession, source: str) -> DataFrame:
    """Find accounts that generate a large share of a day's events.

    These accounts are bots and skew every event count.
    """
    return sketches.find_heavy_hitters(EVENTS.read(spark, source))
