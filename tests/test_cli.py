"""Tests for CLI commands, their output and their exit codes."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

import dailylake
from dailylake import cli
from dailylake.cli.arguments import application_name, parse
from dailylake.cli.commands import RAW_PROFILES
from dailylake.plans.upsert import current_events_table
from dailylake.queries.event_logs import TASK_SKEW_PROFILE_SQL
from dailylake.sources.raw import read_raw_events
from tests import rough_tables
from tests.comparing import assert_matches_sql, assert_rows
from tests.lakes import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    event,
    make_events_df,
    write_raw_csv,
    snapshot_mtimes,
)


@pytest.fixture
def command(spark, lake, monkeypatch):
    monkeypatch.setenv("LAKE", lake.root)
    return lambda *argv: cli.main([str(arg) for arg in argv], spark)


def test_pipeline_steps_run_individually(command, lake, tmp_path, capsys):
    source = tmp_path / "day one.csv"
    source.write_text(f"{rough_tables.HEADER}\ne1,a,1\ne2,,2\n")
    assert command("ingest-check", "--run-date", MONDAY) == 1
    assert lake.raw_folder(MONDAY) in capsys.readouterr().out
    assert command("land", source, "--run-date", MONDAY) == 0
    assert command("ingest-check", "--run-date", MONDAY) == 0
    assert command("aggregate", "--run-date", MONDAY, "--salt", 4) == 0
    assert command("validate", "--run-date", MONDAY) == 1
    assert command("publish", "--run-date", MONDAY) == 1
    assert not Path(lake.curated.path).exists()
    assert command("publish", "--run-date", MONDAY, "--max-null-rate", 0.5) == 0
    assert "published (n_rows=2, null_rate=0.5)" in capsys.readouterr().out
    assert_rows(lake.published(), [("a", 1, 1.0, MONDAY), (None, 1, 2.0, MONDAY)])


def test_backfill_reports_failures_and_rerun_skips_published_dates(
    command, lake, capsys
):
    date_range_args = "--start-date", MONDAY, "--end-date", WEDNESDAY
    write_raw_csv(lake, MONDAY, "e1,a,1")
    write_raw_csv(lake, WEDNESDAY, "e1,a,1")
    assert command("backfill", *date_range_args) == 1
    assert f"{TUESDAY}: no input" in capsys.readouterr().out
    mtimes_before = snapshot_mtimes(lake.curated.path)
    write_raw_csv(lake, TUESDAY, "e1,a,1")
    assert command("audit", "pending") == 0
    assert f"{TUESDAY}|unpublished" in capsys.readouterr().out
    assert command("run", *date_range_args, "--skip-published") == 0
    assert command("run", *date_range_args, "--skip-published") == 0
    assert lake.curated.marked() == [MONDAY, TUESDAY, WEDNESDAY]
    assert mtimes_before.items() <= snapshot_mtimes(lake.curated.path).items()


def test_stage_by_name_allows_publishing_after_header_drift(command, lake):
    write_raw_csv(lake, MONDAY, "web,1,a,e1", header="channel,amount,category,event_id")
    assert command("run", "--run-date", MONDAY) == 1
    assert command("convert", "stage-by-name", "--run-date", MONDAY) == 0
    assert command("publish", "--run-date", MONDAY) == 0
    assert_rows(lake.published(), [("a", 1, 1.0, MONDAY)])


def test_convert_reports_skipped_files(command, lake, capsys):
    write_raw_csv(lake, MONDAY, "e1,a,1")
    write_raw_csv(
        lake, MONDAY, "e2;a;1", name="b.csv", header="event_id;category;amount"
    )
    assert command("convert", "compact", "--run-date", MONDAY) == 1
    assert f"{MONDAY}: header drift (n_left_out=1," in capsys.readouterr().out


def test_generate_requires_overwrite_flag_to_replace_raw_data(command, lake):
    write_raw_csv(lake, MONDAY, "e1,a,1")
    mtimes_before = snapshot_mtimes(lake.raw)
    assert command("generate", "--run-date", MONDAY, "--rows", 7) == 1
    assert snapshot_mtimes(lake.raw) == mtimes_before
    assert command("generate", "--run-date", MONDAY, "--rows", 7, "--overwrite") == 0
    assert read_raw_events(lake, [MONDAY]).count() == 7


def test_staged_changes_can_be_inspected_before_publish(command, spark, lake, tmp_path):
    def run_and_read_output(command_name: str, exit_code: int = 0):
        output_path = str(tmp_path / command_name)
        assert (
            command(command_name, "--run-date", MONDAY, "--output", output_path)
            == exit_code
        )
        return spark.read.parquet(output_path)

    write_raw_csv(lake, MONDAY, "e1,a,1")
    write_raw_csv(lake, TUESDAY, "e1,t,1")
    assert command("run", "--run-date", MONDAY, TUESDAY) == 0
    assert command("check-rules", "--run-date", MONDAY) == 0
    write_raw_csv(lake, MONDAY, "e2,b,", name="late.csv")
    assert command("aggregate", "--run-date", MONDAY) == 0
    assert_rows(run_and_read_output("read"), [("a", 1, 1.0, MONDAY)])
    assert_rows(
        run_and_read_output("diff").select("category", "change"), [("b", "added")]
    )
    violations_df = run_and_read_output("check-rules", exit_code=1).filter("NOT passed")
    assert_rows(violations_df, [(MONDAY, "total_null_rate", 0.5, 0.2, False)])


def test_reconcile_reports_changes_since_publish(
    command, spark, lake, tmp_path, capsys
):
    for day in (MONDAY, TUESDAY):
        write_raw_csv(lake, day, "e1,a,1", "e2,b,2")
    assert command("run", "--run-date", MONDAY, TUESDAY) == 0
    write_raw_csv(lake, TUESDAY, "e1,a,5", "e3,c,3")
    lake.curated.mark([WEDNESDAY])
    mtimes_before = snapshot_mtimes(lake.root)
    assert command("reconcile", "--run-date", MONDAY) == 0
    assert command("reconcile", "--output", tmp_path / "report") == 1
    expected_statuses = f"{MONDAY}: match\n{TUESDAY}: mismatch\n{WEDNESDAY}: no raw\n"
    assert capsys.readouterr().out.endswith(expected_statuses)
    assert_rows(
        spark.read.parquet(str(tmp_path / "report")),
        [
            (TUESDAY, "a", "changed", 1, 1, 5.0, 1.0),
            (TUESDAY, "b", "extra", 0, 1, None, 2.0),
            (TUESDAY, "c", "missing", 1, 0, 3.0, None),
        ],
    )
    assert command("compact") == 0
    assert f"{MONDAY}: keep (files_before=1, files_after=1)" in capsys.readouterr().out
    assert snapshot_mtimes(lake.root) == mtimes_before


@pytest.mark.parametrize("report", RAW_PROFILES)
def test_profile_reports_on_raw_data(command, lake, capsys, report):
    for day in (MONDAY, TUESDAY):
        write_raw_csv(lake, day, *(f"e{i},a,1" for i in range(30)))
    assert command("profile", report, "--run-date", MONDAY, TUESDAY) == 0
    assert MONDAY in capsys.readouterr().out


@pytest.mark.parametrize(
    ("dedup_by", "totals"),
    [
        ("id", [("A", 1, 1.0), ("a", 1, 4.0)]),
        ("cleansed-id", [("a", 1, 1.0)]),
        ("whole-row", [("A", 2, 3.0), ("a", 1, 4.0)]),
    ],
)
def test_run_applies_selected_deduplication_strategy(command, lake, dedup_by, totals):
    write_raw_csv(lake, MONDAY, "e1,A,1", "e1,A,1", "e1,A,2", " e1,a,4")
    assert command("run", "--run-date", MONDAY, "--dedup-by", dedup_by) == 0
    assert_rows(lake.published().drop("run_date"), totals)


def test_parquet_input_can_be_exported_and_merged(command, spark, lake, tmp_path):
    events_df = make_events_df(
        spark, event(MONDAY, "e", "a", 1.0), event(TUESDAY, "e", "b", 2.0)
    )
    events_df.write.partitionBy("dt").parquet(str(tmp_path / "whole"))
    assert command("export", "--input", tmp_path / "whole") == 0
    assert command("ingest-check", "--run-date", MONDAY, TUESDAY) == 0
    assert command("merge", "--input", tmp_path / "whole") == 0
    assert_rows(current_events_table(lake).read().select("category"), [("b",)])
    events_df.drop("amount").write.parquet(str(tmp_path / "narrow"))
    with pytest.raises(ValueError, match="lacks the columns amount"):
        command("merge", "--input", tmp_path / "narrow")


def test_history_reports_on_job_attempts(command, rough_dir, capsys):
    assert (
        command("history", "restarts", "--input", f"{rough_dir}/job_attempts.parquet")
        == 0
    )
    assert "next_step" in capsys.readouterr().out


def test_skew_experiment_runs_on_generated_events(command, lake, capsys):
    assert (
        command("generate", "--run-date", MONDAY, "--rows", 5000, "--num-cold", 3) == 0
    )
    assert command("skew-experiment", "--run-date", MONDAY) == 0
    stdout = capsys.readouterr().out
    assert "salt 1:" in stdout and "salt 16:" in stdout and "identical" in stdout
    assert (
        stdout.count("max/median task") == 2
        and "1.00 in rows, 1.00 in time" not in stdout
    )
    assert sum(row.cnt for row in lake.staging.read().collect()) == 5000


def test_word_count_writes_tab_separated_lines(command, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "text").write_text("lake raw lake\tLake\nlake")
    assert (
        command("word-count", "--input", tmp_path / "in", "--output", tmp_path / "out")
        == 0
    )
    output_text = "".join(
        path.read_text() for path in (tmp_path / "out").glob("part-*")
    )
    assert sorted(output_text.splitlines()) == ["Lake\t1", "lake\t3", "raw\t1"]


def test_task_skew_report_from_log_directory_matches_sql(
    command, spark, tmp_path, rough_dir
):
    log_dir = tmp_path / "logs"
    report_dir = tmp_path / "report"
    log_dir.mkdir()
    for log_name, _, line in sorted(rough_tables.generate_tables()["event_log_lines"]):
        with (log_dir / log_name).open("a") as log_file:
            print(line, file=log_file)
    assert command("logs", "task-skew", "--input", log_dir, "--output", report_dir) == 0
    assert_matches_sql(
        spark.read.parquet(str(report_dir)), TASK_SKEW_PROFILE_SQL, rough_dir
    )


def test_stream_stops_after_processing_available_data(command, spark, lake, tmp_path):
    make_events_df(spark, event(MONDAY, "e", "a", 1.0)).write.parquet(
        str(tmp_path / "inbox")
    )
    assert command("stream", "publish", "--input", tmp_path / "inbox") == 0
    assert_rows(lake.published(), [("a", 1, 1.0, MONDAY)])


def test_query_runs_by_name(command, rough_dir, capsys):
    assert command("query", "duplicate_report", "--input", rough_dir) == 0
    assert "n_conflicting_ids" in capsys.readouterr().out


@pytest.mark.parametrize(
    "line",
    [
        f"run --run-date {MONDAY}",
        f"run --lake= --run-date {MONDAY}",
        "run --lake x --run-date ../..",
        f"run --lake x --start-date {MONDAY}",
        f"run --lake x --start-date {TUESDAY} --end-date {MONDAY}",
        f"run --lake x --run-date {MONDAY} --salt 0",
        f"run --lake x --run-date {MONDAY} --versioned --skip-published",
        f"validate --lake x --run-date {MONDAY} --max-null-rate 2",
    ],
)
def test_rejects_invalid_arguments(line, monkeypatch):
    monkeypatch.delenv("LAKE", raising=False)
    with pytest.raises(SystemExit, match="2"):
        parse(line.split())


def test_application_name_matches_log_report_format():
    args = parse(f"aggregate --lake x --run-date {MONDAY} --salt 16".split())
    assert application_name(args) == "events-agg-salt16-20260601"


def test_process_exits_nonzero_for_failed_date(tmp_path):
    result = subprocess.run(
        [
            sys.executable,
            "-m",
            "dailylake",
            "validate",
            "--run-date",
            MONDAY,
            "--lake",
            tmp_path,
        ],
        cwd=Path(dailylake.__file__).parents[1],
        env={
            **os.environ,
            "PYSPARK_SUBMIT_ARGS": "--conf spark.ui.enabled=false pyspark-shell",
        },
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == 1 and f"{MONDAY}: zero rows" in result.stdout
