"""Benchmark skew mitigations, whose effectiveness depends on the data and the cluster.

Task skew metrics come from the Spark event logs of the same jobs that are timed.
"""

import logging
import statistics
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from dailylake.operators.aggregate import count_and_sum
from dailylake.operators.joins import (
    can_broadcast,
    salted_join,
    choose_shuffle_join_hint,
)
from dailylake.plans import daily
from dailylake.reports.stages import labelled_stages
from dailylake.schemas import BIGINT, BOOLEAN, DOUBLE, STRING, build_schema
from dailylake.scratch import materialize
from dailylake.session import (
    job_label,
    scoped_settings,
    get_shuffle_partitions,
    create_small_dataframe,
)
from dailylake.sources.event_logs import read_log_lines, recorded_events
from dailylake.sources.lake import Lake

log = logging.getLogger(__name__)

_TRIAL_SCHEMA = build_schema(
    workload=STRING,
    remedy=STRING,
    seconds=DOUBLE,
    speedup=DOUBLE,
    n_tasks=BIGINT,
    max_task_rows=BIGINT,
    median_task_rows=DOUBLE,
    skew_ratio=DOUBLE,
    duration_ratio=DOUBLE,
    recommended=BOOLEAN,
    skipped=STRING,
)
_STAGE_METRICS = ["n_tasks", "max_rows", "median_rows", "rows_ratio", "ms_ratio"]
_BASELINE_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
_AQE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


class SaltedRun(NamedTuple):
    """One :func:`compare_salts` run, with its job label and a snapshot of the staged totals."""

    salt: int
    label: str
    seconds: float
    totals: DataFrame


def compare_salts(
    lake: Lake, events: DataFrame, run_date: str, salts: Sequence[int] = (1, 16)
) -> list[SaltedRun]:
    """Stage a date once per salt factor, labelled ``agg-saltN-YYYYMMDD`` in the event log."""
    runs = []
    with lake.claim([run_date]):
        for salt in salts:
            label = f"agg-salt{salt}-{run_date.replace('-', '')}"
            start_time = time.perf_counter()
            with job_label(lake.spark, label):
                daily.stage(lake, events, [run_date], salt)
            seconds = time.perf_counter() - start_time
            log.info("%s took %.2f s", label, seconds)
            runs.append(
                SaltedRun(
                    salt, label, seconds, materialize(lake.staging.read([run_date]))
                )
            )
    return runs


def get_max_skew_ratios(log_lines: DataFrame) -> dict[str, tuple[float, float]]:
    """Return the highest post-shuffle max/median task row and duration ratios per job label."""
    stages = labelled_stages(log_lines).filter("reads_shuffle").fillna(float("inf"))
    max_ratios = stages.groupBy("label").agg(F.max("rows_ratio"), F.max("ms_ratio"))
    return {
        label: (rows_ratio, ms_ratio)
        for label, rows_ratio, ms_ratio in max_ratios.collect()
    }


class _SkewMitigation(NamedTuple):
    """A skew mitigation strategy for a workload, with an optional skip reason."""

    workload: str
    name: str
    settings: Mapping[str, str]
    plan: Callable[[], DataFrame]
    skipped: str | None = None

    @property
    def label(self) -> str:
        return f"{self.workload}: {self.name}"

    def timed(self, spark: SparkSession) -> float:
        with scoped_settings(spark, {**_BASELINE_SETTINGS, **self.settings}), job_label(
            spark, self.label
        ):
            start_time = time.perf_counter()
            self.plan().write.format("noop").mode("overwrite").save()
            return time.perf_counter() - start_time


def benchmark_skew_mitigations(
    events: DataFrame,
    dimension: DataFrame,
    key: str,
    measure: str,
    salt: int = 16,
    min_speedup: float = 1.2,
    repeats: int = 3,
) -> DataFrame:
    """Benchmark an aggregation and a join on ``key``, unmitigated and with each mitigation.

    Mitigations are ordered cheapest first. After a warm-up, the trials run round-robin ``repeats``
    times and the median duration is reported. Task metrics come from the post-shuffle stage with
    the largest task, or from the scan if there is no shuffle. The recommendation is the first
    mitigation that reaches ``min_speedup`` and also shrinks that task, otherwise 'none'.

    The baseline join is intentionally left skewed. An inapplicable mitigation is not run; its row
    has null metrics and the reason in ``skipped``. To isolate each mitigation's effect, all shuffle
    joins use the same strategy: a hash join if the dimension allows it, otherwise sort-merge.
    """
    spark = events.sparkSession
    events = events.select(*dict.fromkeys([key, measure]))
    workloads = [
        list(_build_aggregate_mitigations(events, key, measure, salt)),
        list(_build_join_mitigations(events, dimension, key)),
    ]
    runnable = [
        mitigation
        for mitigations in workloads
        for mitigation in mitigations
        if not mitigation.skipped
    ]
    for mitigation in runnable:
        if mitigation.name == "salting":
            mitigation.timed(spark)
    with recorded_events(spark) as event_log:
        timings = [
            [mitigation.timed(spark) for mitigation in runnable] for _ in range(repeats)
        ]
    durations = {
        mitigation.label: statistics.median(samples)
        for mitigation, samples in zip(runnable, zip(*timings))
    }
    stages = labelled_stages(read_log_lines(spark, event_log, numbered=False))
    bottleneck_stage = F.max_by(
        F.struct(*_STAGE_METRICS), F.struct("reads_shuffle", "max_rows")
    )
    metrics = dict(stages.groupBy("label").agg(bottleneck_stage).collect())
    rows = [
        row
        for mitigations in workloads
        for row in _compare_to_baseline(mitigations, durations, metrics, min_speedup)
    ]
    return create_small_dataframe(spark, rows, _TRIAL_SCHEMA)


def _compare_to_baseline(
    mitigations: list[_SkewMitigation],
    durations: dict[str, float],
    metrics: dict[str, Row],
    min_speedup: float,
) -> Iterator[tuple]:
    """Yield the result rows for one workload, using its first mitigation as the baseline."""
    baseline = mitigations[0]
    speedups = {
        label: durations[baseline.label] / duration
        for label, duration in durations.items()
    }
    max_task_rows = {label: stage.max_rows for label, stage in metrics.items()}

    def is_effective(mitigation: _SkewMitigation) -> bool:
        is_faster = speedups.get(mitigation.label, 0) >= min_speedup
        return is_faster and max_task_rows.get(mitigation.label, 0) < max_task_rows.get(
            baseline.label, 0
        )

    recommended = next(filter(is_effective, mitigations), baseline)
    for mitigation in mitigations:
        timing = durations.get(mitigation.label), speedups.get(mitigation.label)
        task_metrics = metrics.get(mitigation.label, [None] * len(_STAGE_METRICS))
        yield mitigation.workload, mitigation.name, *timing, *task_metrics, mitigation is recommended, mitigation.skipped


def _doubled_partition_settings(events: DataFrame) -> dict[str, str]:
    return {
        "spark.sql.shuffle.partitions": str(
            2 * get_shuffle_partitions(events.sparkSession)
        )
    }


def _build_aggregate_mitigations(
    events: DataFrame, key: str, measure: str, salt: int
) -> Iterator[_SkewMitigation]:
    def build_aggregate(salt_factor: int = 1) -> DataFrame:
        return count_and_sum(events, [key], measure, salt_factor)

    yield _SkewMitigation("aggregate", "none", {}, build_aggregate)
    yield _SkewMitigation(
        "aggregate", "adaptive execution", _AQE_SETTINGS, build_aggregate
    )
    yield _SkewMitigation(
        "aggregate",
        "more partitions",
        _doubled_partition_settings(events),
        build_aggregate,
    )
    yield _SkewMitigation("aggregate", "salting", {}, lambda: build_aggregate(salt))


def _build_join_mitigations(
    events: DataFrame, dimension: DataFrame, key: str
) -> Iterator[_SkewMitigation]:
    shuffle_hint = choose_shuffle_join_hint(dimension, [key])

    def build_join(hint: str = shuffle_hint) -> DataFrame:
        return events.join(dimension.hint(hint), key, "left")

    def build_salted_join() -> DataFrame:
        return salted_join(events, dimension, [key], "left", method=shuffle_hint)

    key_counts = events.groupBy(key).count()
    max_key_share = key_counts.agg(
        F.zeroifnull(F.max("count") / F.sum("count"))
    ).first()[0]
    has_hot_key = max_key_share * 2 * get_shuffle_partitions(events.sparkSession) > 1
    partition_skip_reason = (
        f"one key has {max_key_share:.1%} of the rows and stays in one task"
        if has_hot_key
        else None
    )
    broadcast_skip_reason = (
        None
        if can_broadcast(dimension)
        else "the dimension is over the broadcast limit"
    )
    yield _SkewMitigation("join", "none", {}, build_join)
    yield _SkewMitigation("join", "adaptive execution", _AQE_SETTINGS, build_join)
    yield _SkewMitigation(
        "join",
        "more partitions",
        _doubled_partition_settings(events),
        build_join,
        partition_skip_reason,
    )
    yield _SkewMitigation("join", "salting", {}, build_salted_join)
    yield _SkewMitigation(
        "join", "broadcast", {}, lambda: build_join("broadcast"), broadcast_skip_reason
    )
