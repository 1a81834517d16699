"""Check that approximate aggregates stay within their error bounds of the exact results."""

from math import ceil, floor

import pytest

from rotorwatch.plans import payloads, sensors
from rotorwatch.plans.shared_sql import floor_to
from tests.support.tables import connect

DAY = floor_to("millis", 86_400_000)


@pytest.fixture(params=["sample_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def assert_near_quantile(estimate, sorted_values, quantile, tolerance):
    min_rank = floor((quantile - tolerance) * len(sorted_values))
    max_rank = ceil((quantile + tolerance) * len(sorted_values))
    assert estimate in sorted_values[max(min_rank, 1) - 1 : max_rank]


def test_daily_quantiles_within_tolerance(spark, tables):
    sql = f"SELECT (metric, {DAY}), list(value ORDER BY value) FROM telemetry WHERE isfinite(value) GROUP BY ALL"
    expected = dict(connect(tables).sql(sql).fetchall())
    for row in sensors.approx_metric_quantiles(spark, tables).collect():
        sorted_values = expected.pop((row.metric, row.day_ms))
        assert row.readings == len(sorted_values)
        for estimate, quantile in zip(row[3:], (0.01, 0.5, 0.95, 0.99), strict=True):
            assert_near_quantile(estimate, sorted_values, quantile, 0.002)
    assert not expected


def test_arrival_delay_quantiles_within_tolerance(spark, tables):
    sql = """
        SELECT motor_id, list_sort(list(arrival_ms - millis)) FROM payload_archive
        WHERE motor_id IS NOT NULL AND millis IS NOT NULL GROUP BY ALL"""
    expected = dict(connect(tables).sql(sql).fetchall())
    for row in payloads.approx_arrival_delay(spark, tables).collect():
        sorted_delays = expected.pop(row.motor_id)
        assert row[1:4] == (
            len(sorted_delays),
            sum(delay < 0 for delay in sorted_delays),
            sorted_delays[-1],
        )
        for estimate, quantile in zip(row[4:], (0.5, 0.9, 0.99), strict=True):
            assert_near_quantile(estimate, sorted_delays, quantile, 0.005)
    assert not expected


def test_daily_and_weekly_active_motor_counts_within_tolerance(spark, tables):
    sql = f"""
        SELECT (day_ms, span), (count(*), count(DISTINCT motor_id), count(DISTINCT (motor_id, metric)),
                                count(DISTINCT (motor_id, millis)))
        FROM (SELECT DISTINCT {DAY} AS day_ms, unnest([1, 7]) AS span FROM telemetry)
        JOIN telemetry ON {DAY} BETWEEN day_ms - (span - 1) * 86400000 AND day_ms
        GROUP BY day_ms, span"""
    expected = dict(connect(tables).sql(sql).fetchall())
    for row in sensors.approx_active_motors(spark, tables).collect():
        reading_count, *distinct_counts = expected.pop((row.day_ms, row.span_days))
        assert row.readings == reading_count
        assert list(row[3:]) == pytest.approx(distinct_counts, rel=0.05, abs=2)
    assert not expected
