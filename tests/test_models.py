"""Tests for model accuracy on held-out data, absence of data leakage and handling of insufficient data."""

import math
import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.crosscheck import render_crosscheck_sql
from footfall.functions.times import DAY, timestamp_literal
from footfall.models.automation import (
    automated_account_scores,
    human_active_users,
    run_automated_account_scores,
)
from footfall.models.churn import churn_scores, run_churn_scores
from footfall.models.conversion import run_activity_conversion_odds
from footfall.models.forecast import dau_forecast, run_dau_forecast
from footfall.models.next_activity import next_activity, run_next_activity
from footfall.models.nowcast import dau_nowcast, run_dau_nowcast
from footfall.models.segments import run_user_segments, user_segments
from footfall.sources.extracts import read_events
from tests.builders import to_datetime, event, make_events_df
from tests.support import assert_rows, query_extract, collect_sorted_rows

NEXT_EVENTS_SQL = """
    SELECT distinct_id, event_time, event, lead(event) OVER history AS next_event,
           lead(event_time) OVER history <= event_time + INTERVAL 30 MINUTE AS same_visit
    FROM event_data WHERE event IS NOT NULL WINDOW history AS (PARTITION BY distinct_id ORDER BY event_time)"""


def test_conversion_odds_satisfy_markov_chain_equations(spark, any_extract):
    transitions = query_extract(
        any_extract,
        f"SELECT event, if(same_visit, next_event, NULL) FROM ({NEXT_EVENTS_SQL})",
    )
    transition_counts = Counter(collect_sorted_rows(transitions))
    odds = collect_sorted_rows(run_activity_conversion_odds(spark, any_extract))
    probabilities = {name: probability for name, _, _, probability in odds}
    assert set(probabilities) == {name for name, _ in transition_counts}
    for name, event_count, exit_share, probability in odds:
        outgoing = {
            successor: count
            for (source, successor), count in transition_counts.items()
            if source == name
        }
        expected = (
            sum(
                count * probabilities.get(successor, 0)
                for successor, count in outgoing.items()
            )
            / event_count
        )
        assert (event_count, exit_share) == (
            sum(outgoing.values()),
            outgoing.get(None, 0) / event_count,
        )
        assert probability == pytest.approx(
            1 if name == "order_placed" else expected, rel=1e-9, abs=0
        )


def test_churn_scores_cover_recently_active_users(spark, any_extract):
    scores = run_churn_scores(spark, any_extract).toArrow()
    expected = query_extract(
        any_extract,
        """SELECT distinct_id, count(DISTINCT ago) FILTER (ago > 0), min(ago) FILTER (ago > 0), min(ago) > 0
           FROM (SELECT distinct_id, DATE '2022-10-27' - event_time::DATE AS ago FROM event_data)
           WHERE ago BETWEEN -27 AND 28 GROUP BY 1 HAVING max(ago) > 0""",
    )
    assert_rows(scores.drop_columns("churn_probability"), collect_sorted_rows(expected))
    assert all(
        0 <= probability <= 1 for probability in scores["churn_probability"].to_pylist()
    )


@pytest.mark.parametrize("history_days", [28, 32, 100_000])
def test_churn_scores_meet_auc_and_calibration_targets_without_leakage(
    spark, large_extract, history_days
):
    cutoff = date(2022, 10, 27)
    events = read_events(spark, large_extract).where(
        F.col("event_date") >= cutoff - history_days * DAY
    )
    scores = churn_scores(events, cutoff).toPandas().sort_values("distinct_id")
    num_churned = scores.churned.sum()
    num_retained = (~scores.churned).sum()
    area_under_roc = (
        scores.churn_probability.rank()[scores.churned].sum()
        - num_churned * (num_churned + 1) / 2
    ) / (num_churned * num_retained)
    assert area_under_roc >= 0.75
    assert abs(scores.churn_probability.mean() - scores.churned.mean()) <= 0.1

    history_only = (
        churn_scores(events.where(F.col("event_date") < cutoff), cutoff)
        .toPandas()
        .sort_values("distinct_id")
    )
    assert np.allclose(history_only.churn_probability, scores.churn_probability)


@pytest.mark.parametrize("extract", ["sample_extract", "large_extract"])
def test_segments_are_compact_and_centroid_distances_are_correct(
    spark, request, extract
):
    data_dir = request.getfixturevalue(extract)
    activity_counts = Counter(
        collect_sorted_rows(
            query_extract(data_dir, "SELECT distinct_id, event FROM event_data")
        )
    )
    top_events_sql = "SELECT event FROM event_data WHERE event IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 20"
    users, event_counts, segments, distances = map(
        np.array,
        zip(*collect_sorted_rows(run_user_segments(spark, data_dir)), strict=True),
    )
    names = query_extract(data_dir, top_events_sql)["event"].to_pylist()
    profiles = (
        np.array([[activity_counts[user, name] for name in names] for user in users])
        / event_counts[:, None]
    )
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(4)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)

    assert (
        set(users) == {user for user, _ in activity_counts}
        and event_counts.sum() == activity_counts.total()
    )
    assert np.allclose(distances, centroid_distances[np.arange(len(users)), segments])
    assert (centroid_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert (distances**2).sum() <= 0.8 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("names", [[], [None], ["a"], ["a", "a", "b", None]])
def test_one_segment_per_profile_when_fewer_profiles_than_segments(spark, names):
    events = make_events_df(
        spark, [event(user, "2022-10-01", name) for user, name in enumerate(names)]
    )
    users = collect_sorted_rows(user_segments(events))
    assert [(user, distance) for user, _, _, distance in users] == [
        (user, 0) for user in range(len(names))
    ]
    assert len({segment for _, _, segment, _ in users}) == len(set(names))


def test_forecast_covers_two_weeks_for_each_recently_active_country(spark, any_extract):
    dau = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            query_extract(any_extract, render_crosscheck_sql("country_dau"))
        )
    }
    cutoff = date(2022, 11, 10)
    countries = {country for country, day in dau if cutoff - 28 * DAY <= day < cutoff}
    days = [
        (cutoff + offset * DAY, cutoff + (offset % 7 - 7) * DAY) for offset in range(14)
    ]
    forecast = run_dau_forecast(spark, any_extract).toArrow()
    assert_rows(
        forecast.drop_columns("forecast_dau"),
        [
            (code, day, dau.get((code, day), 0), dau.get((code, baseline_day), 0))
            for code in countries
            for day, baseline_day in days
        ],
    )
    assert all(0 <= value < math.inf for value in forecast["forecast_dau"].to_pylist())


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, large_extract):
    events = read_events(spark, large_extract)
    cutoff = date(2022, 11, 10)
    forecast = (
        dau_forecast(events, cutoff)
        .toPandas()
        .sort_values(["country_code", "event_date"])
    )
    errors = (
        forecast[["forecast_dau", "naive_dau"]]
        .sub(forecast.actual_dau, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_dau < errors.naive_dau
    history_only = dau_forecast(
        events.where(F.col("event_date") < cutoff), cutoff
    ).toPandas()
    assert np.allclose(
        history_only.sort_values(["country_code", "event_date"]).forecast_dau,
        forecast.forecast_dau,
    )


def test_nowcast_covers_two_weeks_and_is_never_below_known_dau(spark, any_extract):
    nowcast = run_dau_nowcast(spark, any_extract).toArrow()
    expected = query_extract(
        any_extract,
        """SELECT day::DATE, count(DISTINCT distinct_id) FILTER (dl_updated_at <= '2022-10-15'),
                  count(DISTINCT distinct_id)
           FROM range(DATE '2022-10-01', DATE '2022-10-15', INTERVAL 1 DAY) AS days (day)
           LEFT JOIN event_data ON event_time::DATE = day GROUP BY 1""",
    )
    assert_rows(nowcast.drop_columns("estimated_dau"), collect_sorted_rows(expected))
    assert all(
        known <= estimate < math.inf
        for _, known, _, estimate in collect_sorted_rows(nowcast)
    )


def test_nowcast_beats_known_dau_baseline_without_leakage(spark, large_extract):
    events = read_events(spark, large_extract)
    as_of = to_datetime("2022-10-15")
    nowcast = dau_nowcast(events, as_of).toPandas().sort_values("event_date")
    assert (nowcast.estimated_dau - nowcast.final_dau).abs().sum() < 0.5 * (
        nowcast.final_dau - nowcast.known_dau
    ).sum()
    history_only = dau_nowcast(
        events.where(F.col("dl_updated_at") <= timestamp_literal(as_of)), as_of
    ).toPandas()
    assert np.allclose(
        history_only.sort_values("event_date").estimated_dau, nowcast.estimated_dau
    )


def test_nowcast_is_exact_for_constant_lag_distribution(spark):
    days = [to_datetime("2022-10-15") - days_ago * DAY for days_ago in range(1, 21)]
    lags = [1] * 6 + [2] * 3 + [5]
    rows = [
        event(user, day, loaded=day + lag * DAY)
        for day in days
        for user, lag in enumerate(lags)
    ]
    assert_rows(
        dau_nowcast(make_events_df(spark, rows), to_datetime("2022-10-15")).select(
            "estimated_dau"
        ),
        [(10.0,)] * 14,
    )


def test_next_activity_predicts_known_label_for_every_event_with_successor(
    spark, any_extract
):
    predictions = run_next_activity(spark, any_extract).toArrow()
    held_out_sql = f"""SELECT * EXCLUDE (same_visit) FROM ({NEXT_EVENTS_SQL})
                   WHERE event_time >= '2022-11-01' AND next_event IS NOT NULL"""
    training_events = query_extract(
        any_extract,
        f"SELECT event FROM ({NEXT_EVENTS_SQL}) WHERE event_time < '2022-11-01'",
    )
    assert_rows(
        predictions.drop_columns("predicted_next"),
        collect_sorted_rows(query_extract(any_extract, held_out_sql)),
    )
    assert set(predictions["predicted_next"].to_pylist()) <= set(
        training_events["event"].to_pylist()
    )


def test_next_activity_beats_majority_class_baseline(spark, sample_extract):
    predictions = run_next_activity(spark, sample_extract).toPandas()
    baseline_accuracy = predictions.actual_next.value_counts(normalize=True).max()
    assert (
        predictions.predicted_next == predictions.actual_next
    ).mean() >= baseline_accuracy + 0.15


@pytest.mark.parametrize(
    "cutoff, expected",
    [(date(2022, 10, 4), ["b", "a"]), (date(2022, 10, 1), [None] * 5)],
)
def test_next_activity_trains_only_on_events_before_cutoff(spark, cutoff, expected):
    names = ["a", "b", "a", "a", "new", "new"]
    events = make_events_df(
        spark,
        [event(1, f"2022-10-0{day}", name) for day, name in enumerate(names, start=1)],
    )
    assert [
        row[-1] for row in collect_sorted_rows(next_activity(events, cutoff))
    ] == expected


@pytest.fixture
def people_and_bots(spark):
    """Synthetic events for 80 humans, a bot that polls every minute (-1) and a login shared across two cities (-2)."""
    rng = random.Random(6)
    start = to_datetime("2022-10-01 08:00")

    def make_visit_events(user, num_events, cities):
        times = sorted(
            {start + timedelta(seconds=rng.uniform(0, 3000)) for _ in range(num_events)}
        )
        return [event(user, time, geoip_city_name=rng.choice(cities)) for time in times]

    human_events = [
        row
        for user in range(80)
        for row in make_visit_events(user, rng.randint(1, 40), ["Port", None])
    ]
    bot_events = [event(-1, start + timedelta(minutes=minute)) for minute in range(50)]
    return make_events_df(
        spark, human_events + bot_events + make_visit_events(-2, 90, ["Port", "Hill"])
    )


def test_flags_only_bots_and_shared_logins(people_and_bots):
    flagged = automated_account_scores(people_and_bots).where("is_automated")
    assert_rows(
        flagged.select("distinct_id", "main_signal"),
        [(-1, "regularity"), (-2, "place_changes")],
    )


def test_detects_slow_bots_and_location_changes_across_hour_boundaries(
    spark, people_and_bots
):
    start = to_datetime("2022-10-01")
    slow_bot_events = [event(-3, start + i * timedelta(minutes=30)) for i in range(42)]
    multi_location_events = [
        event(
            -4,
            start + timedelta(hours=hour, minutes=hour**2 % 59),
            geoip_city_name="Port",
            geoip_country_code=code,
        )
        for hour, code in enumerate(["XA", "XB"] * 11)
    ]
    scores = automated_account_scores(
        people_and_bots.union(
            make_events_df(spark, slow_bot_events + multi_location_events)
        )
    )
    bot, multi_location_user = (
        scores.where("distinct_id < -2").orderBy(F.desc("distinct_id")).collect()
    )
    assert (bot.regularity, bot.place_changes, multi_location_user.place_changes) == (
        40 / 62,
        0,
        21 / 42,
    )
    assert bot.is_automated and multi_location_user.is_automated


def test_human_active_users_excludes_flagged_accounts(people_and_bots):
    event_count = people_and_bots.count()
    expected = [
        (grain, date(2022, 10, 1), 82, 80, event_count, event_count - 140)
        for grain in ("day", "month")
    ]
    assert_rows(human_active_users(people_and_bots), expected)


def test_every_account_is_scored(spark, any_extract):
    scores = run_automated_account_scores(spark, any_extract).toArrow()
    accounts = query_extract(
        any_extract, "SELECT distinct_id, count(*) FROM event_data GROUP BY 1"
    )
    assert_rows(scores.select(["distinct_id", "events"]), collect_sorted_rows(accounts))
    assert all(0 <= score <= 1 for score in scores["score"].to_pylist())


def test_most_active_account_scores_highest_and_flag_rate_is_low(spark, large_extract):
    scores = run_automated_account_scores(spark, large_extract).toPandas()
    assert scores.score.idxmax() == scores.events.idxmax()
    assert 1 <= scores.is_automated.sum() <= 0.01 * len(scores)
