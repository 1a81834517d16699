"""Check the physical plan properties that keep jobs fast on large and skewed tables."""

import re

import pytest

from rotorwatch.operators import profiles
from rotorwatch.plans.catalog import JOBS

ORDERED_JOBS = (
    "newest_payload_per_batch",
    "fault_episodes",
    "rotor_lock_risk",
    "backtest_alerts_on_history",
    "readings_before_alerts",
    "merge_maintenance_windows",
    "resample_motor_signals",
    "rolling_anomalies",
    "reporting_sessions",
    "stuck_sensor_runs",
    "smooth_sensor_series",
    "sensor_profile_by_state",
)


@pytest.fixture
def plan_of(spark, odd_tables, capsys):
    def explain(job, run=False):
        result_df = JOBS[job](spark, odd_tables)
        if run:
            result_df.collect()
        result_df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("job", ORDERED_JOBS)
def test_ordered_jobs_run_in_jvm_and_partition_by_time_first(plan_of, job):
    plan = plan_of(job)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|Python|Pandas|InArrow", plan
    )
    first_shuffle_keys = re.search(r"hashpartitioning\((.*), \d+\)", plan)[1]
    assert set(re.findall(r"(\w+)#", first_shuffle_keys)) - {"motor_id", "metric"}


@pytest.mark.parametrize(
    "job", ["motor_status", "smooth_sensor_series", "backtest_alerts_on_history"]
)
def test_two_pass_fold_reuses_shuffle_exchange(plan_of, job):
    assert "ReusedExchange" in plan_of(job, run=True)


@pytest.mark.parametrize(
    "job", ["pivot_features", "score_payloads", "faults_hidden_by_batching"]
)
def test_scoring_prunes_metrics_schema_to_name_and_double_value(plan_of, job):
    assert "metrics:array<struct<name:string,double_value:double>>>" in plan_of(job)


@pytest.mark.parametrize(
    "job", ["flatten_metrics", "metric_catalog", "stored_vs_scored_audit"]
)
def test_storage_prunes_unsupported_fields_from_read_schema(plan_of, job):
    assert not re.search(
        "ReadSchema.*(string_value|bytes_value|body|gps)", plan_of(job)
    )


@pytest.mark.parametrize(
    "job", ["vibration_wear_trend", "daily_peak_motors", "resample_motor_signals"]
)
def test_metric_filter_is_pushed_down_to_scan(plan_of, job, monkeypatch):
    monkeypatch.setattr(profiles, "materialize", lambda df: df)
    assert re.search(r"PushedFilters.*(In|EqualTo)\(metric", plan_of(job))


def test_ranking_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit\n.*\n.*Partial", plan_of("daily_peak_motors"))


def test_messages_are_decoded_once(plan_of):
    assert (
        len(
            re.findall(
                r"^\(\d+\) ArrowEvalPython",
                plan_of("reconcile_topic_with_table"),
                re.MULTILINE,
            )
        )
        == 1
    )
