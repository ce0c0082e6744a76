"""Small edge-case tables containing ties, nulls and extreme values.

All data is synthetic, including the malformed CSV and JSON text. Values are sampled from short
lists to produce as many kinds of duplicates and key collisions as possible.
"""

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from dailylake.filesystem import MIB
from dailylake.reports.attempts import STEPS
from dailylake.sources.tables import TABLE_SCHEMAS

BOM = chr(0xFEFF)
HEADER = "event_id,category,amount"
# The last two values sort in opposite orders by code point and by UTF-16 code unit.
NAMES = ["a", "A", " a", f"a{chr(0xA0)}", "", "NULL", "x,y", chr(0xFF01), chr(0x1F388)]
EDGE_CASE_NAMES = [
    *NAMES,
    'say "x"',
    "back\\",
    "two\nlines",
    "\t",
    "#c",
    f"{BOM}b",
    "<null>",
]
AMOUNTS = [None, 0.0, -0.0, 0.1, 0.125, -3.25, 1 / 3, 19.99, 12345.67, 1e-11]
EXTREME_AMOUNTS = {"huge": 1e18, "endless": math.inf, "nan": math.nan}
FIRST_DAY = date(2026, 6, 1)
# Falls in the daylight saving time gap of the session time zone.
DST_GAP_TIMESTAMP = datetime(2026, 3, 8, 2, 30)


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table to Parquet with its predefined schema and return the directory path."""
    for name, rows in tables.items():
        schema = to_arrow_schema(TABLE_SCHEMAS[name])
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def generate_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every test table, keyed by table name."""
    rng = random.Random(seed)
    pick = rng.choice
    curated = _generate_totals(rng, [-3, -2, 0, 1, 2, 3, 7])
    overlap_rows = [
        row
        for row in curated
        if row[0] is not None and row[3] >= str(_date_at_offset(1))
    ]
    staged = _generate_totals(rng, [-5, -2, 4]) + [
        row for row in overlap_rows if rng.random() < 0.9
    ]
    texts = [
        None,
        "",
        f"{BOM}lead x",
        "a\tb\fc\rd\r\ne\n",
        f"a\vb a{chr(0xA0)}b  A a, a",
        'q"\\',
    ]
    events = _generate_raw_events(rng)
    # One date whose aggregate matches its events except for floating-point error in the total.
    matching_events = [
        (event_id, "a", 0.1, _date_at_offset(12), "a.csv", _timestamp_at_offset(12))
        for event_id in "abcc"
    ]
    shop_rows = [*curated, ("a", 3, 0.3, str(_date_at_offset(12)))]
    return {
        "raw_events": events,
        "shop_events": events + matching_events,
        "shop_agg": [(*row, f"f{index % 4}") for index, row in enumerate(shop_rows)],
        "shop_markers": [
            (str(_date_at_offset(n)), _timestamp_at_offset(n))
            for n in (-3, 0, 1, 2, 4, 8, 9, 12)
        ],
        "event_files": _generate_uploads(rng),
        "staged_agg": [*staged, ("no total", 2, None, str(_date_at_offset(5)))],
        "curated_agg": curated,
        "publish_markers": [
            (str(_date_at_offset(n)), _timestamp_at_offset(n))
            for n in (-3, 0, 2, *range(7, 14))
        ],
        "categories": [
            (name, pick([None, 1, 2, 3, 9]), pick([None, "N"])) for name in NAMES[1:]
        ],
        "departments": [(1, "same"), (2, "same"), (3, None), (4, "unused")],
        "lake_objects": _generate_objects(rng),
        "job_attempts": _generate_attempts(rng),
        "event_log_lines": _generate_log_lines(rng),
        "documents": list(enumerate(texts[2:] + texts)),
        "events": [
            (
                pick(range(9)),
                pick(
                    [
                        None,
                        _timestamp_at_offset(0),
                        _timestamp_at_offset(1) - timedelta(microseconds=1),
                    ]
                ),
            )
            + (pick(EDGE_CASE_NAMES), pick(AMOUNTS))
            for _ in range(40)
        ]
        + [(1, _timestamp_at_offset(3), None, 1.0), (1, DST_GAP_TIMESTAMP, "", None)],
        "lineitem": [
            (pick([1, 2]), *(pick([None, 1, 2]) for _ in range(3)))
            + (*(pick([None, 1.0, math.nan]) for _ in range(4)), pick(NAMES), None)
            + (pick([None, _timestamp_at_offset(0)]),)
            for _ in range(200)
        ],
    }


def _date_at_offset(offset: int) -> date:
    return FIRST_DAY + timedelta(offset)


def _timestamp_at_offset(offset: int) -> datetime:
    return datetime(2026, 6, 1) + timedelta(offset)


def _generate_raw_events(rng: random.Random) -> list[tuple]:
    pick = rng.choice
    ids = [None, "", " ", " e1", *(f"e{n}" for n in range(40))]
    delays = [
        timedelta(0),
        timedelta(1) - timedelta(microseconds=1),
        timedelta(1),
        timedelta(25),
    ]
    rows = []
    for offset in (-1, 0, 1, 2, 3, 9, 29, 30):
        categories = (
            [*EDGE_CASE_NAMES, None, None, None]
            if offset in (2, 3)
            else EDGE_CASE_NAMES
        )
        for _ in range(pick([30, 150])):
            landed_at = _timestamp_at_offset(offset) + pick(
                delays[:2] if offset == 0 else delays
            )
            row = (
                pick(ids),
                pick(categories),
                pick(AMOUNTS),
                _date_at_offset(offset),
                f"f{pick(range(99))}.csv",
            )
            rows += [(*row, landed_at)] * pick([1, 1, 3])
    for category, amount in EXTREME_AMOUNTS.items():
        rows += [
            (
                f"{category}{n}",
                category,
                amount,
                _date_at_offset(1),
                "x.csv",
                _timestamp_at_offset(1),
            )
            for n in range(3)
        ]
    rows += [
        (None, "a", 1.0, _date_at_offset(4), "no ids.csv", _timestamp_at_offset(4))
    ]
    rows += [(None, None, None, _date_at_offset(7), "nulls.csv", DST_GAP_TIMESTAMP)] * 2
    rng.shuffle(rows)
    return rows


def _generate_uploads(rng: random.Random) -> list[tuple]:
    pick = rng.choice
    valid_headers = [HEADER, HEADER.upper(), '"event_id",category,"amount"']
    drifted_headers = [
        "amount,event_id,category",
        f"x,{HEADER}",
        f"{HEADER},",
        f"{HEADER},amount",
        "id",
    ]
    drifted_headers += ["event_id, category,amount", f'"{HEADER}"']
    valid_amounts = [
        "1",
        "-2.5",
        "+.5",
        "3.",
        " 4e2 ",
        "1E-2",
        '"7.25"',
        '" 8"',
        "",
        '""',
    ]
    invalid_amounts = [
        "n/a",
        "NaN",
        "inf",
        "1d",
        "0x1p3",
        ".",
        "1e",
        " ",
        "1 2",
        '"1,5"',
        chr(0xFF11),
        "1\t",
    ]
    file_names = [
        "a.csv",
        "A.csv",
        "b c+%20.txt",
        f"{chr(0xE9)}[1].csv",
        "k=v",
        "_hidden",
        ".hidden",
    ]

    def generate_line(require_category: bool) -> str:
        category = pick(["a", "A", " a", "NULL", '"x,y"', '"back\\"', "0042", "#"])
        fields = [pick(["", '""', " ", "#1", *(f"e{n}" for n in range(30))]), category]
        fields += [pick(valid_amounts + invalid_amounts), pick(["", "extra"])]
        if not require_category and rng.random() < 0.2:
            fields[1] = pick(["", '""'])
        return ",".join(
            fields[
                : pick([2, 3, 3, 3, 3, 4] if require_category else [1, 2, 3, 3, 3, 4])
            ]
        )

    def generate_csv(offset: int) -> str:
        header = pick(
            valid_headers + drifted_headers if offset in (2, 6) else valid_headers
        )
        body = [
            pick([generate_line(offset < 2)] * 8 + ["", "  ", HEADER])
            for _ in range(pick([0, 30, 30]))
        ]
        line_ending = pick(["\n", "\r\n"])
        lines = [*pick([[], [], ["", " "]]), header, *(body if offset != 5 else [])]
        return pick(["", "", BOM]) + line_ending.join(lines) + pick(["", line_ending])

    files = [
        (n, pick(file_names), generate_csv(n))
        for n in (-1, 0, 1, 2, 3, 5, 6)
        for _ in range(12)
    ]
    files += [
        (6, f"drift{n}", f"{header}\n1,2,3,4\n")
        for n, header in enumerate(drifted_headers)
    ]
    files += [
        (0, "empty", ""),
        (0, "blank", " \r\n\n"),
        (0, "mark", BOM),
        (7, "_only", HEADER),
    ]
    files += [(8, "empty", "")]
    rng.shuffle(files)
    return [
        (n, _date_at_offset(offset), name, _timestamp_at_offset(-n), body)
        for n, (offset, name, body) in enumerate(files)
    ]


def _generate_totals(rng: random.Random, offsets: list[int]) -> list[tuple]:
    rows = []
    for offset in offsets:
        categories = (
            [*EDGE_CASE_NAMES, None, None] if offset % 2 == 0 else EDGE_CASE_NAMES
        )
        run_date = str(_date_at_offset(offset))
        for _ in range(25):
            rows.append(
                (
                    rng.choice(categories),
                    rng.choice([0, 1, 7]),
                    rng.choice(AMOUNTS),
                    run_date,
                )
            )
        rows += [
            (category, 1, total, run_date)
            for category, total in EXTREME_AMOUNTS.items()
        ]
    return rows


def _generate_objects(rng: random.Random) -> list[tuple]:
    pick = rng.choice
    file_names = [
        "p1",
        "p2",
        "p3",
        "_SUCCESS",
        "_SUCCESS",
        "_success",
        ".crc",
        "",
        "sub/p1",
        "_t/p1",
    ]
    paths = {
        "raw",
        "staging/_x",
        "staging/_x/",
        "staging//.a/b",
        "raw/_tmp/x",
        "Staging/_a/b",
    }
    for _ in range(1500):
        layer = pick(["raw", "staging", "curated"])
        partition_key = pick(
            ["dt" if layer == "raw" else "run_date"] * 8
            + ["dt", "run_date", "RUN_DATE"]
        )
        day = pick(
            [*(str(_date_at_offset(n)) for n in range(14)), "2026-99-99", "2026-6-1"]
        )
        paths.add(
            f"{layer}/{pick(['a', 'A', '_a', '', 'a=b'])}/{partition_key}={day}/{pick(file_names)}"
        )
    sizes = [0, 1, 128 * MIB - 1, 128 * MIB, 256 * MIB, 256 * MIB + 1]
    return [
        (path, pick(sizes), _timestamp_at_offset(pick([0, 1, 2, 3])))
        for path in sorted(paths)
    ]


def _generate_attempts(rng: random.Random) -> list[tuple]:
    pick = rng.choice
    messages = [
        None,
        "",
        "NULL RATE\nno Input",
        "zero rows, missing columns",
        "Null Rate",
        "oom",
    ]
    rows = []
    for attempt_id in rng.sample(range(-300, 300), 600):
        started_at = DST_GAP_TIMESTAMP + timedelta(minutes=20 * pick(range(-3, 5)))
        duration_minutes = pick([None, -20, 0, 0.001, 20, 20, 20, 40])
        ended_at = (
            None
            if duration_minutes is None
            else started_at + timedelta(minutes=duration_minutes)
        )
        run_fields = (
            pick(["a", "A", ""]),
            str(_date_at_offset(pick(range(12)))),
            pick(STEPS),
            pick([1, 2, 3]),
        )
        outcome = pick(["success", "success", "success", "failed", "running"])
        rows.append(
            (attempt_id, *run_fields, outcome, started_at, ended_at, pick(messages))
        )
    return rows


def _generate_log_lines(rng: random.Random) -> list[tuple]:
    rows = []
    for log_index in range(30):
        lines = [
            _maybe_corrupt_line(rng, json.dumps(_generate_log_event(rng)))
            for _ in range(rng.choice([3, 90]))
        ]
        rows += [
            (f"log{log_index}", line_no, line) for line_no, line in enumerate(lines, 1)
        ]
    rng.shuffle(rows)
    return rows


def _maybe_corrupt_line(rng: random.Random, line: str) -> str:
    mutations = [
        line[:-1],
        line[:40],
        f"{line} x",
        line * 2,
        f"{line},{line}",
        f"[{line}]",
        "null",
    ]
    mutations += [
        "",
        "7",
        line.replace('"', "'"),
        f" {line} ",
        line.replace("Spark", "\\u0053park"),
    ]
    return rng.choice(mutations) if rng.random() < 0.1 else line


def _generate_log_event(rng: random.Random) -> dict:
    pick = rng.choice

    def maybe_corrupt(value):
        return (
            pick([None, "5", 2.5, True, [1], {"a": 1}])
            if rng.random() < 0.04
            else value
        )

    def generate_string_field(*choices: str):
        return pick([None, 5, {"a": 1}]) if rng.random() < 0.06 else pick(choices)

    def generate_metrics(*names: str):
        return maybe_corrupt(
            {name: maybe_corrupt(pick([0, 0, 1, 3, 10, 128 * MIB])) for name in names}
        )

    salted_app_names = [
        f"d-x-agg-salt{salt}-2026060{day}"
        for salt in ("1", "16", "04")
        for day in (1, 2)
    ]
    task_info = {
        "Launch Time": maybe_corrupt(100),
        "Finish Time": maybe_corrupt(pick([100, 101, 103, 110, 900])),
    }
    stage_info = {
        "Stage ID": maybe_corrupt(pick(range(12))),
        "Parent IDs": maybe_corrupt(
            [maybe_corrupt(pick(range(14))) for _ in range(pick(range(6)))]
        ),
        "Submission Time": maybe_corrupt(10),
        "Completion Time": maybe_corrupt(pick([5, 10, 20, 30])),
    }
    fields_by_type = {
        "ApplicationStart": {
            "App Name": generate_string_field("d-publish-1", *salted_app_names),
            "Timestamp": maybe_corrupt(3),
        },
        "ApplicationEnd": {"Timestamp": maybe_corrupt(pick([3, 50, 99]))},
        "JobEnd": {
            "Job Result": maybe_corrupt(
                {"Result": generate_string_field(*["JobSucceeded"] * 9, "JobFailed")}
            )
        },
        "ExecutorAdded": {
            "Executor ID": generate_string_field("1", "2"),
            "Timestamp": maybe_corrupt(4),
        },
        "ExecutorRemoved": {
            "Executor ID": generate_string_field("1", "2"),
            "Timestamp": maybe_corrupt(9),
        },
        "StageCompleted": {"Stage Info": maybe_corrupt(stage_info)},
        "Other": {"Note": "SparkListenerTaskEnd", "Timestamp": 1},
        "TaskEnd": {
            "Stage ID": maybe_corrupt(pick([0, 1, 2])),
            "Stage Attempt ID": maybe_corrupt(pick([0, 0, 0, 1])),
            "Task End Reason": maybe_corrupt(
                {"Reason": generate_string_field(*["Success"] * 5, "TaskKilled")}
            ),
            "Task Info": maybe_corrupt(
                {**task_info, "Executor ID": generate_string_field("1", "2", "")}
            ),
            "Task Metrics": maybe_corrupt(
                {
                    "Disk Bytes Spilled": maybe_corrupt(pick([0, 7])),
                    "Shuffle Read Metrics": generate_metrics(
                        "Remote Bytes Read", "Local Bytes Read", "Total Records Read"
                    ),
                    "Input Metrics": generate_metrics("Bytes Read", "Records Read"),
                }
            ),
        },
    }
    event_type = pick([*fields_by_type, *["TaskEnd"] * 14, *["StageCompleted"] * 5])
    return {"Event": f"SparkListener{event_type}", **fields_by_type[event_type]}
