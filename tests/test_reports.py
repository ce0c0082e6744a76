"""Tests that compare reports on small synthetic datasets with hand-computed results."""

import json
from datetime import date, datetime
from hashlib import md5

from dailylake.operators.compare import fingerprints
from dailylake.reports import applications, attempts, executor_pool, listing
from dailylake.schemas import JOB_ATTEMPT_SCHEMA, LAKE_OBJECT_SCHEMA, LOG_LINE_SCHEMA
from dailylake.session import create_small_dataframe
from dailylake.sources.event_logs import TASK_END
from tests.comparing import assert_rows
from tests.lakes import MONDAY, make_totals_df

MINUTE_MS = 60_000


def make_log_lines_df(spark, **logs: list[dict | str]):
    rows = [
        (log_name, line_no, event if isinstance(event, str) else json.dumps(event))
        for log_name, events in logs.items()
        for line_no, event in enumerate(events, 1)
    ]
    return create_small_dataframe(spark, rows, LOG_LINE_SCHEMA)


def make_listener_event(
    event_type: str, minute: int, executor_id: str | None = None
) -> dict:
    return {
        "Event": f"SparkListener{event_type}",
        "Timestamp": minute * MINUTE_MS,
        "Executor ID": executor_id,
    }


def task(executor_id: str, start: int, end: int, reason: str = "Success") -> dict:
    info = {
        "Executor ID": executor_id,
        "Launch Time": start * MINUTE_MS,
        "Finish Time": end * MINUTE_MS,
    }
    return {"Event": TASK_END, "Task End Reason": {"Reason": reason}, "Task Info": info}


def test_late_and_overdue_publishes_count_as_missed_deadlines(spark):
    publish_attempts = {
        "on time": ("2026-06-01", "success", "2026-06-02 06:00"),
        "published again": ("2026-06-01", "success", "2026-06-04 00:00"),
        "late": ("2026-06-02", "success", "2026-06-03 10:00"),
        "overdue": ("2026-06-03", "failed", "2026-06-04 01:00"),
        "not yet due": ("2026-06-04", "failed", "2026-06-05 06:00"),
    }
    rows = [
        (
            attempt_id,
            "d",
            day,
            "publish",
            1,
            outcome,
            *[datetime.fromisoformat(timestamp)] * 2,
            None,
        )
        for attempt_id, (day, outcome, timestamp) in enumerate(
            publish_attempts.values()
        )
    ]
    assert attempts.publish_timeliness(
        create_small_dataframe(spark, rows, JOB_ATTEMPT_SCHEMA)
    ).first().asDict() == {
        "dataset": "d",
        "n_dates": 4,
        "n_published": 2,
        "n_late": 1,
        "n_overdue": 1,
        "n_missed": 2,
        "median_hours": 8.0,
        "max_hours": 10.0,
    }


def test_dates_without_visible_raw_files_are_reported_as_gaps(spark):
    paths = [f"raw/a/dt=2026-06-0{day}/x.csv" for day in (1, 2, 5, 7)] + [
        "raw/b/dt=2026-06-04/x"
    ]
    paths += ["raw/a/dt=2026-06-03/_hidden", "curated/a/run_date=2026-06-06/x"]
    objects = create_small_dataframe(
        spark, [(path, 1, datetime(2026, 7, 1)) for path in paths], LAKE_OBJECT_SCHEMA
    )
    gaps = [
        ("a", date(2026, 6, 3), date(2026, 6, 4), 2),
        ("a", *[date(2026, 6, 6)] * 2, 1),
    ]
    assert_rows(listing.missing_input(objects), gaps)


def test_executor_activity_reports_metrics_per_executor(spark):
    events = [
        make_listener_event("ExecutorAdded", 0, executor_id) for executor_id in "12"
    ]
    events += [task("1", 1, 3), task("1", 3, 8, "ExecutorLostFailure"), task("3", 8, 9)]
    lines = make_log_lines_df(
        spark, run=[*events, make_listener_event("ExecutorRemoved", 8, "1")]
    )
    assert_rows(
        applications.executor_activity(lines),
        [
            ("run", "1", 2, 1, 5 * MINUTE_MS, 7 * MINUTE_MS, True, 8 * MINUTE_MS),
            ("run", "2", 0, 0, 0, 0, False, None),
            ("run", "3", 1, 0, 0, MINUTE_MS, False, None),
        ],
    )


def test_executor_pool_usage_is_aggregated_by_hour(spark):
    lines = make_log_lines_df(
        spark,
        ended=[
            make_listener_event("ExecutorAdded", 30, "1"),
            make_listener_event("ExecutorAdded", 50, "2"),
            make_listener_event("ExecutorRemoved", 60, "1"),
            make_listener_event("ApplicationEnd", 70),
            task("2", 50, 99),
        ],
        broken_off=[make_listener_event("ExecutorAdded", 70, "1"), task("1", 70, 80)],
        later=[
            make_listener_event("ExecutorAdded", 180, "1"),
            make_listener_event("ExecutorRemoved", 240, "1"),
        ],
        without_end=[make_listener_event("ExecutorAdded", 0, "1")],
    )
    hourly_stats = [(1, 40, 2, 30), (2, 20, 1, 40), (0, 0, 0, 60), (1, 60, 1, 0)]
    expected = [
        (
            datetime(1970, 1, 1, hour),
            n_logs,
            executor_minutes * MINUTE_MS,
            peak,
            idle_minutes * MINUTE_MS,
        )
        for hour, (n_logs, executor_minutes, peak, idle_minutes) in enumerate(
            hourly_stats
        )
    ]
    assert_rows(executor_pool.hourly_usage(lines), expected)


def test_json_line_with_trailing_characters_is_malformed(spark):
    line = json.dumps(task("1", 0, 1))
    # One valid line followed by synthetic corrupt variants.
    lines = make_log_lines_df(
        spark, run=[line, f"{line}]x", f"{line}]", f"{line},{{}}]x", f"{line},"]
    )
    summary = applications.application_outcomes(lines).first()
    assert (summary.n_tasks, summary.n_broken_lines) == (1, 4)


def test_fingerprints_preserve_precision_of_large_totals(spark):
    totals = [0.25, 1.2345678901234567e19, -9.87654321e30]
    encoded_rows = [f"a|1|{int(total * 100)}".encode() for total in totals]
    totals_df = make_totals_df(spark, *(("a", 1, total, MONDAY) for total in totals))
    expected = sum(int(md5(row).hexdigest()[:8], 16) for row in encoded_rows)
    assert fingerprints(totals_df).first().fingerprint == expected
