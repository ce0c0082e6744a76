"""Read Spark event logs (JSON Lines) into DataFrames with a fixed schema."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import or_
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType, VariantType

from dailylake.filesystem import Folder
from dailylake.functions.evaluation import with_columns_evaluated_once
from dailylake.schemas import BIGINT, INT, LOG_LINE_SCHEMA, STRING, build_schema
from dailylake.scratch import new_scratch_path
from dailylake.sources.compression import CODEC_EXTENSIONS
from dailylake.sources.objects import read_lines
from dailylake.sources.text import (
    decoded,
    assign_line_numbers,
    select_lines_with_position,
)

APPLICATION_START = "SparkListenerApplicationStart"
APPLICATION_END = "SparkListenerApplicationEnd"
EXECUTOR_ADDED = "SparkListenerExecutorAdded"
EXECUTOR_REMOVED = "SparkListenerExecutorRemoved"
JOB_END = "SparkListenerJobEnd"
JOB_START = "SparkListenerJobStart"
STAGE_COMPLETED = "SparkListenerStageCompleted"
TASK_END = "SparkListenerTaskEnd"

# StringType would coerce JSON numbers and objects to text; a variant preserves the original type.
_TEXT_VARIANT = VariantType()
_ID_ARRAY_TYPE = ArrayType(VariantType())
_SHUFFLE_READ_METRICS_PATH = ("Task Metrics", "Shuffle Read Metrics")
_INPUT_METRICS_PATH = ("Task Metrics", "Input Metrics")

# Column name -> (type in the JSON schema, *path in the JSON object).
_FIELDS = {
    "event": (STRING, "Event"),
    "timestamp": (BIGINT, "Timestamp"),
    "app_name": (_TEXT_VARIANT, "App Name"),
    "job_result": (STRING, "Job Result", "Result"),
    "job_label": (_TEXT_VARIANT, "Properties", "spark.job.description"),
    "job_stage_ids": (_ID_ARRAY_TYPE, "Stage IDs"),
    "named_executor_id": (_TEXT_VARIANT, "Executor ID"),
    "completed_stage_id": (INT, "Stage Info", "Stage ID"),
    "parent_ids": (_ID_ARRAY_TYPE, "Stage Info", "Parent IDs"),
    "submitted_at": (BIGINT, "Stage Info", "Submission Time"),
    "completed_at": (BIGINT, "Stage Info", "Completion Time"),
    "stage_id": (INT, "Stage ID"),
    "stage_attempt": (INT, "Stage Attempt ID"),
    "reason": (_TEXT_VARIANT, "Task End Reason", "Reason"),
    "launched_at": (BIGINT, "Task Info", "Launch Time"),
    "finished_at": (BIGINT, "Task Info", "Finish Time"),
    "executor_id": (_TEXT_VARIANT, "Task Info", "Executor ID"),
    "spilled_bytes": (BIGINT, "Task Metrics", "Disk Bytes Spilled"),
    "remote_bytes": (BIGINT, *_SHUFFLE_READ_METRICS_PATH, "Remote Bytes Read"),
    "local_bytes": (BIGINT, *_SHUFFLE_READ_METRICS_PATH, "Local Bytes Read"),
    "shuffle_records": (BIGINT, *_SHUFFLE_READ_METRICS_PATH, "Total Records Read"),
    "input_bytes": (BIGINT, *_INPUT_METRICS_PATH, "Bytes Read"),
    "input_records": (BIGINT, *_INPUT_METRICS_PATH, "Records Read"),
}
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ROLLED_FILE_NUMBER_PATTERN = r"/events_([0-9]{1,18})_[^/]*\z"
_COMPRESSED_FILE_PATTERN = rf"(?i)\.({CODEC_EXTENSIONS})(\.inprogress|\.compact)?\z"
# Unique sentinel event appended to each line to verify that the parser consumed the whole line.
_END_OF_LINE = uuid.uuid4().hex
_EVENT_DELIVERY_TIMEOUT_MS = 600_000


def read_log_lines(
    spark: SparkSession, log_dir: str, numbered: bool = True
) -> DataFrame:
    """Read all event logs in a directory as log_name, line_no and json_line.

    A log is a file or a subdirectory of rolled files. Uncompressed files are read in splits.
    Compressed files are not splittable, so one task streams each, up to the data written so far.
    Line numbering requires a copy of the lines; if ``numbered`` is false, line_no is null.
    """
    depth = urlsplit(Folder(spark, log_dir).uri()).path.rstrip("/").count("/")
    prefix_pattern = rf"\A[^/]*(//[^/]*)?(/[^/]*){{{depth}}}/"
    path = decoded(F.regexp_replace("_metadata.file_path", prefix_pattern, "")).alias(
        "object_path"
    )
    is_compressed = F.col("_metadata.file_name").rlike(_COMPRESSED_FILE_PATTERN)
    text_df = spark.read.text(log_dir, recursiveFileLookup=True)
    lines = select_lines_with_position(text_df.filter(~is_compressed), path)
    files = spark.read.load(log_dir, "binaryFile", recursiveFileLookup=True)
    if not (compressed_files := files.filter(is_compressed).select(path)).isEmpty():
        decompressed_lines = read_lines(compressed_files, log_dir, unfinished=True)
        lines = lines.union(
            decompressed_lines.select("object_path", F.lit(0), "line_no", "line")
        )

    lines = lines.withColumn("log_name", F.substring_index("object_path", "/", 1))
    if not numbered:
        return lines.select("log_name", F.lit(None).cast("int"), "line").toDF(
            *LOG_LINE_SCHEMA.names
        )
    file_number = F.regexp_extract(
        "object_path", _ROLLED_FILE_NUMBER_PATTERN, 1
    ).try_cast("long")
    sortable_lines = lines.withColumn(
        "block", F.struct(file_number, "object_path", "block")
    )
    return assign_line_numbers(sortable_lines, ["log_name"]).toDF(
        *LOG_LINE_SCHEMA.names
    )


@contextmanager
def recorded_events(spark: SparkSession) -> Iterator[str]:
    """Record Spark events within the block, whether or not event logging is enabled.

    Yields the scratch directory containing the log, which is complete once the block exits.
    """
    log_dir = Folder(spark, new_scratch_path(spark, "events"))
    sc = spark.sparkContext._jsc.sc()
    log_dir.touch(["_recording"])
    listener = getattr(spark._jvm, "org.apache.spark.scheduler.EventLoggingListener")(
        sc.applicationId(),
        sc.applicationAttemptId(),
        getattr(spark._jvm, "java.net.URI")(log_dir.uri()),
        sc.getConf().set("spark.eventLog.compress", "false"),
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty(_EVENT_DELIVERY_TIMEOUT_MS)
    sc.addSparkListener(listener)
    try:
        yield log_dir.qualified()
        sc.listenerBus().waitUntilEmpty(_EVENT_DELIVERY_TIMEOUT_MS)
    finally:
        sc.removeSparkListener(listener)
        listener.stop()


def parse_lines(
    lines: DataFrame, fields: Sequence[str], event_types: Sequence[str] = ()
) -> DataFrame:
    """Parse log lines into log_name, line_no, is_broken, event and the requested fields.

    If ``event_types`` is given, only those events are returned. Missing fields, fields of the
    wrong type and all fields of a malformed line are null.
    """
    json_line = F.col("json_line")
    if event_types:
        # Skip parsing lines that cannot match; Unicode escapes could encode any event name.
        lines = lines.filter(
            reduce(or_, [json_line.contains(token) for token in (*event_types, "\\u")])
        )
    field_names = ["event", *fields]
    # The parser stops after the first value; an array wrapper forces it to read the whole line.
    json_array = F.concat(
        F.lit("["), json_line, F.lit(f',{{"Event":"{_END_OF_LINE}"}}]')
    )
    values = F.from_json(
        json_array, ArrayType(_build_schema(field_names)), _STRICT_JSON_OPTIONS
    )
    parsed = with_columns_evaluated_once(lines, values=values)
    valid_event = F.when(
        F.get("values", 1)["Event"] == _END_OF_LINE, F.get("values", 0)
    )
    events = parsed.select(
        "log_name",
        "line_no",
        valid_event.isNull().alias("is_broken"),
        *(_extract_field(valid_event, name).alias(name) for name in field_names),
    )
    return events.filter(F.col("event").isin(*event_types)) if event_types else events


def get_successful_tasks(lines: DataFrame, *extra_fields: str) -> DataFrame:
    """Return one row per successful task, with its stage, ``duration_ms`` and ``extra_fields``.

    Missing metrics default to 0.
    """
    required = ["stage_id", "stage_attempt", "launched_at", "finished_at"]
    task_end_events = parse_lines(
        lines, ["reason", *required, *extra_fields], [TASK_END]
    )
    tasks = task_end_events.filter(F.col("reason") == "Success").dropna(subset=required)
    return tasks.fillna(0, list(extra_fields)).select(
        "log_name",
        "line_no",
        "stage_id",
        "stage_attempt",
        (F.col("finished_at") - F.col("launched_at")).alias("duration_ms"),
        *extra_fields,
    )


def _build_schema(field_names: Sequence[str]) -> StructType:
    root = build_schema()
    for name in field_names:
        data_type, *parents, leaf = _FIELDS[name]
        struct = root
        for parent in parents:
            if parent not in struct.names:
                struct.add(parent, build_schema())
            struct = struct[parent].dataType
        struct.add(leaf, data_type)
    return root


def _extract_field(event: Column, name: str) -> Column:
    data_type, *path = _FIELDS[name]
    value = event
    for key in path:
        value = value[key]
    if data_type == _TEXT_VARIANT:
        return _cast_variant(value, "STRING", "string")
    if data_type == _ID_ARRAY_TYPE:
        return F.array_compact(
            F.transform(value, lambda item: _cast_variant(item, "BIGINT", "int"))
        )
    return value


def _cast_variant(variant: Column, json_type: str, sql_type: str) -> Column:
    return F.when(F.schema_of_variant(variant) == json_type, variant.try_cast(sql_type))
