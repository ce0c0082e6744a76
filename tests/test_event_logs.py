"""Tests for reading event log directories and computing stage critical paths."""

import json
import subprocess
import sys
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from dailylake.operators.paths import find_heaviest_paths
from dailylake.queries.event_logs import stage_critical_path
from dailylake.reports.stages import critical_paths, stage_skew
from dailylake.session import scoped_settings
from dailylake.sources.event_logs import read_log_lines
from dailylake.sources.tables import load
from tests.comparing import assert_rows, fetch_rows


def compute_expected_paths(data_dir: str) -> list[tuple]:
    durations, parents = Counter(), defaultdict(set)
    for log, line in fetch_rows(
        data_dir, "SELECT log_name, json_line FROM event_log_lines"
    ):
        try:
            info = json.loads(line)["Stage Info"]
            stage, start, end = (
                info["Stage ID"],
                info["Submission Time"],
                info["Completion Time"],
            )
        except (ValueError, KeyError, TypeError):
            continue
        if {type(stage), type(start), type(end)} == {int}:
            durations[log, stage] += end - start
            if isinstance(parent_ids := info["Parent IDs"], list):
                parents[log, stage].update(
                    parent for parent in parent_ids if type(parent) is int
                )
    paths = {}
    for log, stage in sorted(durations):
        resolved_parents = [
            parent for parent in parents[log, stage] if (log, parent) in paths
        ]
        candidates = [(-paths[log, parent][2], parent) for parent in resolved_parents]
        critical_parent = min(candidates)[1] if candidates else None
        _, _, path_ms, length = paths.get((log, critical_parent), (0, None, 0, 0))
        paths[log, stage] = (
            durations[log, stage],
            critical_parent,
            path_ms + durations[log, stage],
            length + 1,
        )
    return [key + values for key, values in paths.items()]


def test_critical_paths_match_reference_implementation(spark, data_dir):
    assert_rows(stage_critical_path(spark, data_dir), compute_expected_paths(data_dir))


def test_critical_paths_match_reference_above_max_group_rows(spark, rough_dir):
    paths = critical_paths(load(spark, rough_dir, "event_log_lines"), max_group_rows=3)
    assert_rows(paths, compute_expected_paths(rough_dir))


def test_heaviest_paths_handle_long_chain_with_sparse_node_ids(spark):
    node = (F.col("id") * 1000).cast("int")
    nodes = spark.range(30_000).select(
        F.lit("g").alias("graph"),
        node.alias("node"),
        F.lit(2).cast("long").alias("weight"),
        F.array(node - 1000, node - 2000).alias("parents"),
    )
    paths = find_heaviest_paths(nodes, max_group_rows=12_000).select(
        "node", "path_weight", "length"
    )
    assert_rows(paths, [(n * 1000, 2 * n + 2, n + 1) for n in range(30_000)])


@pytest.mark.parametrize("block_bytes", ["64", "128m"])
def test_line_numbers_continue_across_splits_and_rolled_files(
    spark, tmp_path, block_bytes
):
    log_dir = tmp_path / "event logs"
    (log_dir / "rolled").mkdir(parents=True)
    (log_dir / "plain.inprogress").write_text(
        "".join(f"line {n}\n" for n in range(1, 41))
    )
    for index in range(1, 12):
        (log_dir / "rolled" / f"events_{index}_app").write_text(f"line {index}\n")
    expected = [("plain.inprogress", n, f"line {n}") for n in range(1, 41)]
    expected += [("rolled", n, f"line {n}") for n in range(1, 12)]
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        assert_rows(read_log_lines(spark, str(log_dir)), expected)


WRITE_EVENT_LOG_SCRIPT = """
import sys
from pyspark.sql import SparkSession
settings = {"spark.eventLog.enabled": True, "spark.eventLog.dir": sys.argv[1]}
settings["spark.ui.enabled"] = False
with SparkSession.builder.master("local[2]").config(map=settings).getOrCreate() as spark:
    spark.sparkContext.parallelize(range(100), 7).count()
"""


def test_reads_spark_event_log_with_default_compression(spark, tmp_path):
    subprocess.run(
        [sys.executable, "-c", WRITE_EVENT_LOG_SCRIPT, tmp_path],
        check=True,
        timeout=600,
    )
    (log_file,) = tmp_path.glob("eventlog_v2_*/events_1_*.zstd")
    (tmp_path / "running.zstd.inprogress").write_bytes(log_file.read_bytes()[:-20])
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        assert log_file.stat().st_size > 4096
        stages = stage_skew(read_log_lines(spark, str(tmp_path))).select(
            "log_name", "n_tasks"
        )
        assert_rows(stages, [(log_file.parent.name, 7), ("running.zstd.inprogress", 7)])


def test_unsupported_log_codec_raises(spark, tmp_path):
    # Synthetic file that starts with the LZ4 magic bytes.
    (tmp_path / "app.lz4").write_bytes(b"LZ4Block" + bytes(40))
    with pytest.raises(Exception, match="app.lz4.*not supported"):
        read_log_lines(spark, str(tmp_path), numbered=False).count()
