"""Tests for segments, ratings, completion probabilities, anomaly scores and release effects."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from playmart.functions.payload import EVENT_NAMES, FIELD_KINDS
from playmart.learning import anomalies, queries, ratings, segments, walks
from playmart.models.staging import EVENTS
from playmart.operators.rows import create_literal_df
from playmart.specs import spec_sql
from tests.compare import assert_same_rows, fetch_sql_rows
from tests.made_up import event, player, session, write_source

SHARE_COLUMNS = list(segments.SHARES)


def fetch_action_shares(source):
    shares = ", ".join(
        f"mean((event_name = '{name}')::INT)" for name in segments.SHARES.values()
    )
    sql = f"""
        SELECT player_id, count(), {shares}
        FROM ({spec_sql("distinct_events")})
        WHERE player_id IS NOT NULL AND event_name IN {tuple(segments.SHARES.values())}
        GROUP BY player_id
        HAVING count() >= 10
    """
    return fetch_sql_rows(source, sql)


def test_action_shares_count_deduplicated_events(spark, tangled_source):
    shares_df = segments.compute_action_shares(EVENTS.read(spark, tangled_source))
    assert_same_rows(shares_df, fetch_action_shares(tangled_source))


@pytest.mark.parametrize("size", ["small", "large"])
def test_segments_are_compact_and_assign_players_to_nearest_centroid(
    spark, request, size
):
    source = request.getfixturevalue(f"{size}_source")
    result_df = queries.player_segments(spark, source)
    assert_same_rows(result_df.drop("segment"), fetch_action_shares(source))

    pdf = result_df.toPandas()
    points = pdf[SHARE_COLUMNS].values
    centroids = pdf.groupby("segment")[SHARE_COLUMNS].mean()
    distances = ((points[:, None] - centroids.values) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == pdf.segment).mean() >= 0.99
    assert (
        distances[pdf.index, pdf.segment].sum()
        <= 0.3 * len(points) * points.var(axis=0).sum()
    )


def test_centroids_are_independent_of_partitioning(spark, small_source):
    shares_df = segments.compute_action_shares(EVENTS.read(spark, small_source))
    assert_same_rows(
        segments.fit_centroids(shares_df),
        segments.fit_centroids(shares_df.repartition(7)),
    )


@pytest.mark.parametrize("distinct", [1, 3, 4, 5])
def test_uses_as_many_segments_as_distinct_points_allow(spark, distinct):
    points = [
        (n / 1000, 1 - n / 1000, 0.0, 0.0) for n in [0] * 500 + list(range(distinct))
    ]
    shares_df = create_literal_df(
        spark, points, ", ".join(f"{column} double" for column in SHARE_COLUMNS)
    )
    assignments = (
        segments.with_segment(shares_df, segments.fit_centroids(shares_df))
        .distinct()
        .collect()
    )
    assert len(assignments) == distinct
    assert {row.segment for row in assignments} == set(range(min(distinct, 4)))


def reference_ratings(source):
    sql = f"""
        SELECT player_id, ({spec_sql("int_field", "chapter_id")})::TEXT AS chapter,
            ({spec_sql("int_field", "deaths_count")}) AS deaths
        FROM ({spec_sql("distinct_events")})
        WHERE event_name = 'chapter_completed' AND player_id IS NOT NULL AND chapter IS NOT NULL
            AND deaths >= 0
    """
    *id_columns, deaths = zip(*fetch_sql_rows(source, sql), strict=True)
    labels, codes = zip(
        *(np.unique(ids, return_inverse=True) for ids in id_columns), strict=True
    )
    death_totals = [np.bincount(axis_codes, deaths) for axis_codes in codes]
    factors = [np.ones(len(axis_labels)) for axis_labels in labels]
    for axis in [0, 1] * 5000:
        exposure = np.bincount(codes[axis], factors[1 - axis][codes[1 - axis]])
        factors[axis] = (1 + death_totals[axis]) / (1 + exposure)
    return {
        (entity_type, label): pytest.approx(
            (count, death_totals[axis][i], factors[axis][i]), rel=1e-7
        )
        for axis, entity_type in enumerate(["player", "chapter"])
        for i, (label, count) in enumerate(
            zip(labels[axis], np.bincount(codes[axis]), strict=True)
        )
    }


@pytest.mark.parametrize("source", ["small", "tangled"])
def test_ratings_match_fixed_point_solution(spark, request, source):
    source = request.getfixturevalue(f"{source}_source")
    result_df = ratings.fit_joint_ratings(EVENTS.read(spark, source))
    assert {row[:2]: row[2:] for row in result_df.collect()} == reference_ratings(
        source
    )


def reference_checkpoint_odds(source):
    sql = f"""
        SELECT checkpoint, lead(checkpoint) OVER in_order, lead(kind) OVER in_order = 2
        FROM (
            SELECT *,
                list_position(
                    ['checkpoint_reached', 'chapter_completed', 'game_closed'], event_name
                ) AS kind,
                if(kind = 1, ({spec_sql("text_field", "checkpoint_id")}), NULL) AS checkpoint
            FROM ({spec_sql("placed_events")})
        )
        WHERE kind > 1 OR checkpoint IS NOT NULL
        WINDOW in_order AS (PARTITION BY player_id ORDER BY event_at, kind, checkpoint)
        QUALIFY checkpoint IS NOT NULL
    """
    transitions = defaultdict(Counter)
    for checkpoint, next_checkpoint, completes in fetch_sql_rows(source, sql):
        transitions[checkpoint][next_checkpoint, bool(completes)] += 1
    probs = dict.fromkeys(transitions, 0.0)
    for checkpoint in list(transitions) * 300:
        outgoing = transitions[checkpoint]
        expected_completions = sum(
            n * probs.get(target, completes)
            for (target, completes), n in outgoing.items()
        )
        probs[checkpoint] = expected_completions / outgoing.total()
    return [
        (checkpoint, transitions[checkpoint].total(), probs[checkpoint])
        for checkpoint in transitions
    ]


@pytest.mark.parametrize("source", ["small", "tangled"])
def test_completion_probabilities_match_markov_chain_limit(spark, request, source):
    source = request.getfixturevalue(f"{source}_source")
    result_df = walks.compute_completion_probabilities(EVENTS.read(spark, source))
    assert_same_rows(result_df, reference_checkpoint_odds(source))


def test_closed_cycle_has_exactly_zero_completion_probability(spark, tmp_path):
    paths = {"p": ["fork", "a", "b", "a", "b"], "q": ["fork", "fork"]}
    events = [
        event(
            None,
            player_id,
            f"2024-02-05 10:00:0{n}",
            "checkpoint_reached",
            checkpoint_id=checkpoint,
        )
        for player_id, path in paths.items()
        for n, checkpoint in enumerate(path)
    ]
    events.append(event(None, "q", "2024-03-01", "chapter_completed"))
    result_df = queries.checkpoint_completion_odds(
        spark, write_source(tmp_path, raw_game_events=events)
    )
    assert sorted(result_df.collect()) == [
        ("a", 2, 0.0),
        ("b", 2, 0.0),
        ("fork", 3, pytest.approx(0.5)),
    ]


def test_long_chain_and_nearly_closed_cycle_converge_in_few_joins(
    spark, tmp_path, monkeypatch
):
    chain = [f"c{n:03d}" for n in range(600)]
    start = datetime(2024, 2, 5)
    paths = {
        "wins": chain,
        "quits": chain[:300],
        "loops": [*"xyz"] * 2000,
        "strays": [*"xzy"] * 2000,
    }
    events = [
        event(
            None,
            player_id,
            str(start + timedelta(seconds=n)),
            "checkpoint_reached",
            checkpoint_id=checkpoint,
        )
        for player_id, path in paths.items()
        for n, checkpoint in enumerate(path)
    ]
    events += [
        event(None, player_id, "2024-03-01", "chapter_completed")
        for player_id in ("wins", "loops")
    ]
    join_calls, original_fn = [], walks._doubled
    monkeypatch.setattr(
        walks, "_doubled", lambda df: join_calls.append(1) or original_fn(df)
    )
    result_df = queries.checkpoint_completion_odds(
        spark, write_source(tmp_path, raw_game_events=events)
    )

    probs = {
        row.checkpoint_id: row.completion_probability for row in result_df.collect()
    }
    assert [probs[checkpoint] for checkpoint in chain] == pytest.approx(
        [0.5] * 300 + [1] * 300, rel=1e-9
    )
    assert probs["x"] == pytest.approx(0.5, rel=1e-9) and probs["y"] < 0.5 < probs["z"]
    assert len(join_calls) <= 16


def reference_anomaly_scores(source):
    feature_exprs = [
        f"(event_name IS NOT DISTINCT FROM '{name}')::INT * present"
        for name in EVENT_NAMES
    ]
    for field, name in anomalies.PAYLOAD_FEATURES.items():
        expr = spec_sql(f"{FIELD_KINDS[field].name.lower()}_field", field)
        feature_exprs.append(
            f"if(event_name = '{name}', trunc(1000 * asinh(({expr})::DOUBLE)), NULL)"
        )
    sql = f"""
        SELECT
            span.* EXCLUDE (session_duration_minutes),
            epoch(session_end_at - session_start_at) / 60,
            count(present),
            {", ".join(f"[ifnull(mean({expr}), 0), count({expr})]" for expr in feature_exprs)}
        FROM (SELECT DISTINCT * FROM ({spec_sql("stg_sessions")})) AS span
        LEFT JOIN (SELECT *, 1 AS present FROM ({spec_sql("placed_events")})) AS event
            ON {spec_sql("holds", "span", "event")}
        GROUP BY ALL
    """

    def compute_time_features(minutes, event_count):
        duration = [0, 0] if minutes is None else [np.arcsinh(minutes), 1]
        has_valid_duration = minutes is not None and minutes >= 0
        event_rate = (
            [np.log1p(event_count) - np.log1p(minutes), 1]
            if has_valid_duration
            else [0, 0]
        )
        return [minutes is None, 1], duration, event_rate

    rows = fetch_sql_rows(source, sql)
    means, counts = np.array(
        [[*compute_time_features(*row[5:7]), *row[7:]] for row in rows]
    ).T
    global_means = np.average(means, axis=1, weights=counts, keepdims=True)
    weighted_squares = (means - global_means) ** 2 * counts
    variances = weighted_squares.sum(axis=1, keepdims=True) / (counts > 0).sum(
        axis=1, keepdims=True
    )
    scores = np.sqrt((weighted_squares / variances).sum(axis=0))
    return {row[:5]: score for row, score in zip(rows, scores, strict=True)}


@pytest.mark.parametrize("kind", ["tangled", "crowded"])
def test_anomaly_scores_match_brute_force_reference(spark, request, kind):
    source = request.getfixturevalue(f"{kind}_source")
    rows = queries.session_anomaly_scores(spark, source).collect()
    scores = {row[:5]: row.anomaly_score for row in rows}
    assert scores == pytest.approx(reference_anomaly_scores(source), abs=1e-4)


def test_injected_anomalies_rank_first_with_expected_top_feature(spark, tmp_path):
    rng, sessions, events = random.Random(5), [], []
    for name in [*map(str, range(200)), "aimbot", "slow_client", "silent"]:
        end = f"2024-02-05 10:{rng.randint(30, 59)}:00"
        sessions.append(session(name, name, "2024-02-05 10:00:00", end))
        if name == "silent":
            continue
        load_time = 900_000 if name == "slow_client" else rng.randint(3000, 9000)
        events.append(event(name, name, end, "game_started", load_time_ms=load_time))
        for kill_index in range(rng.randint(20, 30)):
            headshot = name == "aimbot" or rng.random() < 0.2
            events.append(event(f"{name}-{kill_index}", name, end, headshot=headshot))
    sessions.append(session("endless", "endless", "2024-02-05 10:00:00", None))
    source = write_source(tmp_path, raw_sessions=sessions * 2, raw_game_events=events)
    scores = queries.session_anomaly_scores(spark, source).collect()

    assert len(scores) == len(sessions)
    top_rows = [row for row in scores if row.rank_in_day <= 4]
    top_features = {
        row.session_id: (row.main_trait, row.main_trait_z > 0) for row in top_rows
    }
    assert top_features == {
        "aimbot": ("headshot", True),
        "slow_client": ("load_time_ms", True),
        "silent": ("event_rate", False),
        "endless": ("no_length", True),
    }


def test_session_with_far_future_end_ranks_first(spark, tmp_path):
    end_times = [f"2024-02-05 10:{minute}:00" for minute in range(10, 60)] + [
        "2099-12-31"
    ]
    sessions = [session(end, "p", "2024-02-05 10:00:00", end) for end in end_times]
    scores_df = queries.session_anomaly_scores(
        spark, write_source(tmp_path, raw_sessions=sessions)
    )
    assert [row.session_id for row in scores_df.where("rank_in_day = 1").collect()] == [
        "2099-12-31"
    ]


def test_estimates_effect_for_one_percent_canary_release(spark, tmp_path):
    ids = list(map(str, range(1000)))
    events = [
        event(n, n, "2024-03-01", version="old" if int(n) % 100 else "canary")
        for n in ids
    ]
    sessions = [session(n, n, "2024-03-03", None) for n in ids if int(n) % 100]
    source = write_source(tmp_path, raw_sessions=sessions, raw_game_events=events)
    canary, _ = sorted(queries.release_retention_effect(spark, source).collect())
    assert (canary.compared_player_days, canary.effect) == (10, pytest.approx(-1))


def test_recovers_injected_release_effect_despite_confounding(spark, tmp_path):
    # Regular players update earlier and have higher baseline retention, so the raw retention
    # rate favours the new version even though its true effect is negative.
    rng, day = random.Random(5), date(2024, 3, 1)
    players, sessions, events = [], [], []
    for player_id in map(str, range(8000)):
        is_regular = rng.random() < 0.5
        has_updated = rng.random() < (0.8 if is_regular else 0.2)
        is_retained = rng.random() < (0.9 if is_regular else 0.3) - 0.15 * has_updated
        players.append(player(player_id))
        events.append(
            event(
                player_id, player_id, str(day), version="new" if has_updated else "old"
            )
        )
        for offset in [0] + [-2] * is_regular + [3] * is_retained:
            sessions.append(
                session(None, player_id, str(day + timedelta(offset)), None)
            )
    source = write_source(
        tmp_path, raw_players=players, raw_sessions=sessions, raw_game_events=events
    )
    new, old = sorted(queries.release_retention_effect(spark, source).collect())

    assert new.retention_rate > old.retention_rate
    assert new.effect_low < -0.15 < new.effect_high < -0.1
    assert old.effect == pytest.approx(-new.effect)
