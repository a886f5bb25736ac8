"""Tests that sketches and samples stay within their error bounds."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from footfall.crosscheck import render_crosscheck_sql
from footfall.plans.sampling import is_sampled, run_user_sample
from footfall.plans.sketches import (
    USER_SKETCHES,
    merge_into_sketches,
    run_sketch_rolling_users,
    sketch_rolling_users,
)
from footfall.reports import estimates
from footfall.sources.extracts import with_periods
from tests.support import query_extract, collect_sorted_rows


def is_close(estimate, exact):
    return estimate >= 1 and abs(estimate - exact) <= max(0.05 * exact, 3)


def make_single_day_events(spark, num_users):
    """Build a DataFrame with one event per user, all on the same day."""
    return with_periods(
        spark.range(num_users).selectExpr(
            "id AS distinct_id", "TIMESTAMP_NTZ '2022-10-01' AS event_time"
        )
    )


def test_approximate_active_users(spark, any_extract):
    exact = query_extract(
        any_extract,
        """SELECT grain, date_trunc(grain, event_time)::DATE, geoip_country_code, count(*), count(DISTINCT distinct_id)
           FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM event_data) GROUP BY ALL""",
    )
    for actual, expected in zip(
        collect_sorted_rows(estimates.run_approx_active_users(spark, any_extract)),
        collect_sorted_rows(exact),
        strict=True,
    ):
        assert actual[:4] == expected[:4] and is_close(actual[4], expected[4])


def test_rolling_users_from_sketches(spark, any_extract):
    exact = query_extract(
        any_extract,
        """WITH seen AS (
               SELECT event_time::DATE AS day, distinct_id FROM event_data
               UNION SELECT event_time::DATE, distinct_id FROM staged_events WHERE distinct_id IS NOT NULL)
           SELECT as_of, count(*) FILTER (day = as_of), count(DISTINCT distinct_id) FILTER (day > as_of - 7),
                  count(DISTINCT distinct_id)
           FROM (SELECT DISTINCT day AS as_of FROM seen) JOIN seen ON day BETWEEN as_of - 29 AND as_of GROUP BY 1""",
    )
    for actual, expected in zip(
        collect_sorted_rows(run_sketch_rolling_users(spark, any_extract)),
        collect_sorted_rows(exact),
        strict=True,
    ):
        assert actual[0] == expected[0] and all(map(is_close, actual[1:], expected[1:]))


def test_stored_sketch_has_bounded_size_and_does_not_double_count(spark, warehouse):
    table = warehouse.table(USER_SKETCHES)
    for num_users in (300_000, 1_000_000, 1_000_000):
        merge_into_sketches(table, make_single_day_events(spark, num_users))
    assert len(table.read().first().sketch) < 17_000
    assert is_close(sketch_rolling_users(table.read()).first().approx_30d, 1_000_000)


@pytest.mark.parametrize(
    "extract", ["large_extract", "awkward_extract", "empty_extract"]
)
def test_lateness_quantiles_are_observed_delays_within_rank_tolerance(
    spark, request, extract
):
    data_dir = request.getfixturevalue(extract)
    exact = query_extract(
        data_dir,
        f"""SELECT date_trunc('month', load_date)::DATE, geoip_country_code, count(*), list(delay ORDER BY delay)
            FROM ({render_crosscheck_sql("event_delays")}) WHERE delay IS NOT NULL GROUP BY ALL""",
    )
    estimated = collect_sorted_rows(
        estimates.run_approx_lateness_quantiles(spark, data_dir)
    )
    for actual, (*group, delays) in zip(
        estimated, collect_sorted_rows(exact), strict=True
    ):
        assert list(actual[:3]) == group
        for value, quantile in zip(
            actual[3:], estimates.QUANTILES.values(), strict=True
        ):
            lower_rank = bisect_left(delays, value) / len(delays)
            upper_rank = bisect_right(delays, value) / len(delays)
            assert (
                lower_rank < upper_rank
                and lower_rank <= quantile + 0.005
                and upper_rank >= quantile - 0.005
            )


def test_heavy_users_has_no_false_positives_or_negatives_beyond_tolerance(
    spark, any_extract
):
    detected = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(estimates.run_heavy_users(spark, any_extract))
    }
    exact = query_extract(
        any_extract,
        """SELECT event_time::DATE AS day, distinct_id, count(*), (sum(count(*)) OVER (PARTITION BY day))::BIGINT
           FROM event_data GROUP BY 1, 2""",
    )
    for day, user, event_count, daily_total in collect_sorted_rows(exact):
        if (day, user) in detected:
            total, estimate = detected.pop((day, user))
            assert (
                total == daily_total
                and event_count >= 0.01 * total
                and abs(estimate - event_count) <= 0.01 * total
            )
        else:
            assert event_count < 0.02 * daily_total
    assert not detected


def test_heavy_users_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    user_id = F.col("distinct_id")
    skewed_user_id = (
        F.when(user_id % 50 == 0, -1)
        .when(user_id % 3 == 1, -2)
        .when(user_id % 75 == 2, -3)
        .otherwise(user_id)
    )
    events = make_single_day_events(spark, 600_000).withColumn(
        "distinct_id", skewed_user_id
    )
    exact = dict(events.filter(user_id < 0).groupBy("distinct_id").count().collect())
    detected = dict(
        estimates.heavy_users(events).select("distinct_id", "approx_events").collect()
    )
    assert detected == pytest.approx(
        {-1: exact[-1], -2: exact[-2]}, abs=0.002 * 600_000
    )


def test_sampled_users_retain_full_history(spark, any_extract):
    all_users = query_extract(
        any_extract,
        """SELECT distinct_id, count(*), count(DISTINCT event_time::DATE), min(event_time), max(event_time)
           FROM event_data GROUP BY 1""",
    )
    sample = collect_sorted_rows(run_user_sample(spark, any_extract))
    assert set(sample) <= set(collect_sorted_rows(all_users))
    assert abs(len(sample) - len(all_users) / 10) <= 1.5 * math.sqrt(len(all_users)) + 1


@pytest.mark.parametrize("step", [1, 10, 2**32])
def test_sampling_rate_is_independent_of_id_spacing(spark, step):
    users = spark.range(0, 100_000 * step, step).toDF("distinct_id")
    assert users.filter(is_sampled()).count() == pytest.approx(10_000, abs=400)
