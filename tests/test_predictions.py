"""Tests that predictions are accurate on held-out data and free of future data leakage."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, when

from playmart.analytics.engagement import count_active_players_by_platform
from playmart.learning import churn, forecast, playtime, queries
from playmart.models.staging import PLAYERS, SESSIONS
from playmart.specs import spec_sql
from tests.compare import assert_same_rows, fetch_sql_rows
from tests.made_up import session, write_source


def fetch_churn_outcomes(source):
    sql = f"""
        SELECT player_id, NOT bool_or(session_date BETWEEN '2024-03-25' AND '2024-04-07')
        FROM ({spec_sql("active_days")})
        GROUP BY player_id
        HAVING bool_or(session_date BETWEEN '2024-03-11' AND '2024-03-24')
    """
    return fetch_sql_rows(source, sql)


def fetch_future_play_minutes(source, cohort_start, cohort_end):
    sql = f"""
        SELECT player_id, ifnull(
            sum(session_duration_minutes) FILTER (session_start_at::DATE - day_0 BETWEEN 7 AND 27),
            0
        )
        FROM (
            SELECT player_id, min(first_seen_at)::DATE AS day_0
            FROM ({spec_sql("stg_players")})
            GROUP BY player_id
        )
        LEFT JOIN ({spec_sql("usable_sessions")}) USING (player_id)
        WHERE player_id IS NOT NULL AND day_0 BETWEEN '{cohort_start}' AND '{cohort_end}'
        GROUP BY player_id
    """
    return fetch_sql_rows(source, sql)


def test_dirty_data_yields_exact_labels_and_valid_predictions(spark, tangled_source):
    churn_rows = queries.churn_prediction(spark, tangled_source).collect()
    assert_same_rows(
        [row[:2] for row in churn_rows], fetch_churn_outcomes(tangled_source)
    )
    assert churn_rows and all(0 < row.churn_probability < 1 for row in churn_rows)

    playtime_rows = queries.playtime_prediction(spark, tangled_source).collect()
    expected = fetch_future_play_minutes(tangled_source, "2024-02-19", "2024-03-11")
    assert_same_rows([row[:2] for row in playtime_rows], expected)
    assert playtime_rows and all(
        0 <= row.predicted_minutes < np.inf for row in playtime_rows
    )


def test_churn_model_meets_auc_and_calibration_thresholds(spark, large_source):
    result = queries.churn_prediction(spark, large_source)
    assert_same_rows(
        result.select("player_id", "churned"), fetch_churn_outcomes(large_source)
    )
    pdf = result.toPandas()
    churned, retained = (
        pdf.churn_probability[pdf.churned == label].values for label in (True, False)
    )
    auc = (1 + np.sign(churned[:, None] - retained).mean()) / 2
    assert auc >= 0.78
    assert pdf.churn_probability.mean() == pytest.approx(pdf.churned.mean(), abs=0.04)
    assert pdf.churn_probability.between(0, 1).all()


def test_churn_scores_ignore_sessions_on_or_after_cutoff(spark, small_source, tmp_path):
    def train_and_score(sessions, name):
        churn.train(sessions, date(2024, 3, 11), str(tmp_path / name))
        return churn.score(sessions, date(2024, 3, 25), str(tmp_path / name)).drop(
            "churned"
        )

    sessions = SESSIONS.read(spark, small_source)
    past_sessions = sessions.where("date(session_start_at) < '2024-03-25'")
    assert_same_rows(
        train_and_score(sessions, "all"), train_and_score(past_sessions, "past")
    )


def test_churn_features_cover_long_history(spark, tmp_path):
    cutoff = date(2024, 3, 25)
    sessions = [
        session(None, "p", str(cutoff - timedelta(days)), None)
        for days in range(1, 201)
    ]
    history = SESSIONS.read(spark, write_source(tmp_path, raw_sessions=sessions))
    assert churn.build_churn_features(history, cutoff).collect() == [
        ("p", 1, 14, 200, 200, True)
    ]


def test_playtime_model_beats_training_mean_baseline(spark, large_source):
    result = queries.playtime_prediction(spark, large_source)
    expected = fetch_future_play_minutes(large_source, "2024-02-19", "2024-03-11")
    assert_same_rows(result.select("player_id", "actual_minutes"), expected)
    pdf = result.toPandas()
    mean = np.mean(
        [
            row[1]
            for row in fetch_future_play_minutes(
                large_source, "2024-02-05", "2024-02-18"
            )
        ]
    )
    error = np.linalg.norm(pdf.actual_minutes - pdf.predicted_minutes)
    assert error <= 0.93 * np.linalg.norm(pdf.actual_minutes - mean)
    assert (pdf.predicted_minutes >= 0).all()


def test_playtime_features_use_only_first_week(spark, tangled_source):
    def build_features(sessions):
        players = PLAYERS.read(spark, tangled_source).withColumn(
            "first_seen_at", lit(day_0)
        )
        return playtime.newcomers(players, sessions, day_0, day_0).drop(
            "actual_minutes"
        )

    day_0 = date(2024, 1, 30)
    cutoff = expr("timestamp_ntz '2024-02-06'")
    sessions = SESSIONS.read(spark, tangled_source)
    end = col("session_end_at")
    truncated_sessions = sessions.where(col("session_start_at") < cutoff).withColumn(
        "session_end_at", when(end > cutoff, cutoff).otherwise(end)
    )
    assert build_features(sessions).where("early_minutes > 0").count() > 0
    assert_same_rows(build_features(sessions), build_features(truncated_sessions))


@pytest.mark.parametrize("first_day", [date(2024, 3, 25), date(2024, 4, 1)], ids=str)
def test_forecast_beats_seasonal_naive_baseline(spark, large_source, first_day):
    sessions = SESSIONS.read(spark, large_source)
    counts = {
        (row[0], row[1].toordinal()): row[2]
        for row in count_active_players_by_platform(sessions).collect()
    }
    rows = forecast.forecast_actives(sessions, ["ps5", "pc"], first_day).collect()
    error = naive_error = 0
    for platform, day, actual, predicted in rows:
        assert actual == counts[platform, day.toordinal()]
        error += abs(actual - predicted)
        naive_error += abs(actual - counts[platform, day.toordinal() - 7])
    assert len(rows) == 14
    assert error < 0.8 * naive_error


def test_forecast_uses_only_past_data_and_handles_sparse_data(spark, tangled_source):
    def collect_forecasts(sessions):
        df = forecast.forecast_actives(sessions, ["pc", "unheard of"], date(2024, 4, 1))
        return df.drop("actual_players").collect()

    sessions = SESSIONS.read(spark, tangled_source)
    rows = collect_forecasts(sessions)
    assert len(rows) == 14 and all(0 <= row.forecast_players < 20 for row in rows)
    assert_same_rows(
        rows, collect_forecasts(sessions.where("date(session_start_at) < '2024-04-01'"))
    )
