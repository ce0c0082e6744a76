"""Common table expressions shared by the DuckDB queries in this package."""


def build_dedup_cte(source: str, name: str = "kept") -> str:
    """Build a CTE that deduplicates on dt and event_id, keeping the lowest (category, amount)."""
    return f"""
{name} AS (
    SELECT dt, event_id, category, amount FROM ({source}) WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY dt, event_id ORDER BY category NULLS LAST, amount NULLS LAST) = 1
)"""


DEDUPED_EVENTS = build_dedup_cte("FROM raw_events")

DEDUPED_TOTALS = """
totals AS (
    SELECT category, count(*) AS cnt, sum(amount) AS total, dt::VARCHAR AS run_date
    FROM kept GROUP BY dt, category
)"""

PASSING_TOTALS = """
passing AS (
    SELECT * FROM totals
    WHERE run_date NOT IN (SELECT run_date FROM totals WHERE category IS NULL)
)"""

PUBLISHED_TOTALS = """
marked AS (
    SELECT category, cnt, total, run_date FROM curated_agg
    WHERE run_date IN (SELECT run_date FROM publish_markers)
)"""

CSV_FILES_AND_LINES = r"""
visible AS (
    SELECT dt, file_name, csv_text FROM event_files WHERE file_name[1] NOT IN ('_', '.')
    QUALIFY upload_id = max(upload_id) OVER (PARTITION BY dt, file_name)
), all_lines AS (
    SELECT dt, file_name, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (
        SELECT *, regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS parts
        FROM visible)
), filled AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY dt, file_name) AS is_header,
        list_transform(
            regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1),
            lambda cell: regexp_replace(cell, '^"([^"]*)"$', '\1')) AS cells
    FROM all_lines WHERE trim(line, ' ') <> ''
), files AS (
    SELECT dt, file_name, csv_text, list_transform(cells, lambda cell: lower(cell)) AS header,
        header = ['event_id', 'category', 'amount'] AS header_ok
    FROM visible LEFT JOIN (SELECT * FROM filled WHERE is_header) USING (dt, file_name)
), line_cells AS (
    SELECT dt, file_name, header, header_ok, line_no, line, len(cells) AS n_cells,
        nullif(cells[list_position(header, 'event_id')], '') AS event_id,
        nullif(cells[list_position(header, 'category')], '') AS category,
        nullif(cells[list_position(header, 'amount')], '') AS amount_cell
    FROM filled JOIN files USING (dt, file_name) WHERE NOT is_header
), lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(amount_cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(trim(amount_cell) AS DOUBLE) END AS amount,
        CASE WHEN n_cells < 3 THEN 'too few cells'
            WHEN n_cells > 3 THEN 'too many cells'
            WHEN event_id IS NULL THEN 'missing id'
            WHEN amount_cell IS NOT NULL AND amount IS NULL THEN 'bad amount' END AS reason
    FROM line_cells
)"""

# Variant that also treats lines containing only tabs or other control characters as blank.
CSV_WITHOUT_CONTROL_LINES = CSV_FILES_AND_LINES.replace(
    "trim(line, ' ') <> ''", r"regexp_matches(line, '[^\x00-\x20]')"
)

PARTITION_FILES = r"""
files AS (
    SELECT object_path, size_bytes, updated_at, parts[1] AS layer, parts[2] AS dataset,
        right(parts[3], 10) AS run_date, parts[4][1] NOT IN ('_', '.') AS is_data,
        parts[1] = 'curated' AND parts[4] = '_SUCCESS' AS is_marker
    FROM (SELECT *, string_split(object_path, '/') AS parts FROM lake_objects)
    WHERE len(parts) = 4 AND NOT list_contains(parts, '') AND regexp_full_match(
        parts[1] || '/' || parts[3], '(raw/dt|staging/run_date|curated/run_date)=\d{4}-\d\d-\d\d')
)"""

ROW_FINGERPRINT = """
sum(('0x' || md5(concat_ws('|', coalesce(category, '<null>'), cnt,
    CASE WHEN isfinite(total) THEN round(total * 100)::HUGEINT::VARCHAR ELSE '<null>' END
))[1:8])::BIGINT)::BIGINT"""


def calendar(start_expr: str, end_expr: str, table: str) -> str:
    """Build a ``calendar`` CTE with dt and run_date for each day between two table aggregates."""
    return f"""
calendar AS (
    SELECT moment::DATE AS dt, dt::VARCHAR AS run_date
    FROM (
        SELECT unnest(generate_series({start_expr}::DATE, {end_expr}::DATE, INTERVAL 1 DAY)) AS moment
        FROM {table})
)"""


def _json_integer(*path: str) -> str:
    field = "'/" + "/".join(path) + "'"
    return (
        f"CASE WHEN json_type(doc, {field}) IN ('BIGINT', 'UBIGINT') "
        f"THEN try_cast(doc ->> {field} AS BIGINT) END"
    )


def _json_string(*path: str) -> str:
    field = "'/" + "/".join(path) + "'"
    return f"CASE WHEN json_type(doc, {field}) = 'VARCHAR' THEN doc ->> {field} END"


def _task_metric(*path: str) -> str:
    return f"coalesce({_json_integer('Task Metrics', *path)}, 0)"


LOG_EVENTS_AND_TASKS = f"""
log_events AS (
    SELECT log_name, line_no, doc, json_type(doc) IS DISTINCT FROM 'OBJECT' AS is_broken,
        replace({_json_string("Event")}, 'SparkListener', '') AS kind,
        {_json_integer("Timestamp")} AS happened_at,
        {_json_string("App Name")} AS app_name,
        {_json_string("Executor ID")} AS named_executor_id,
        {_json_string("Job Result", "Result")} AS job_result,
        {_json_integer("Stage Info", "Stage ID")}::INT AS completed_stage_id,
        {_json_integer("Stage Info", "Completion Time")}
            - {_json_integer("Stage Info", "Submission Time")} AS stage_ms,
        {_json_integer("Stage ID")}::INT AS stage_id,
        {_json_integer("Stage Attempt ID")}::INT AS stage_attempt,
        {_json_string("Task End Reason", "Reason")} AS reason,
        {_json_string("Task Info", "Executor ID")} AS executor_id,
        {_json_integer("Task Info", "Finish Time")} AS finished_at,
        {_json_integer("Task Info", "Finish Time")}
            - {_json_integer("Task Info", "Launch Time")} AS duration_ms,
        {_task_metric("Disk Bytes Spilled")} AS spilled,
        {_task_metric("Shuffle Read Metrics", "Remote Bytes Read")}
            + {_task_metric("Shuffle Read Metrics", "Local Bytes Read")} AS shuffled,
        {_task_metric("Shuffle Read Metrics", "Total Records Read")} AS shuffle_records,
        {_task_metric("Input Metrics", "Records Read")} AS input_records
    FROM (SELECT *, try_cast(json_line AS JSON) AS doc FROM event_log_lines)
), tasks AS (
    SELECT * FROM log_events
    WHERE kind = 'TaskEnd' AND reason = 'Success'
        AND stage_id IS NOT NULL AND stage_attempt IS NOT NULL AND duration_ms IS NOT NULL
)"""
