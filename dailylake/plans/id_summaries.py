"""Store daily ID summaries so historical queries do not need to rescan the events."""

from pyspark.sql import DataFrame

from dailylake.claims import get_or_create_int_setting
from dailylake.filesystem import Folder
from dailylake.functions.dates import count_rows_by_date
from dailylake.operators import sketches
from dailylake.schemas import BIGINT, BINARY, DATE, build_schema
from dailylake.session import scoped_settings
from dailylake.sources.buckets import BucketedTable
from dailylake.sources.lake import Lake
from dailylake.sources.partitioned import PartitionedTable

# Parquet v2 data pages store sorted integers with delta encoding.
_DELTA_ENCODING_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
}
_BIT_WIDTH_NAME = "_bits"
# The history may exceed its initial capacity until it reaches this false positive rate.
_MAX_FALSE_POSITIVE_RATE = 0.005


def store_sketches(lake: Lake, events: DataFrame) -> None:
    """Overwrite the distinct-count sketch for each date in ``events``."""
    _sketch_table(lake).replace(sketches.build_id_sketches(events))


def estimate_distinct_ids(lake: Lake) -> DataFrame:
    """Estimate daily, weekly and overall distinct ID counts from the stored sketches."""
    return sketches.estimate_distinct_ids_by_period(_sketch_table(lake).read())


def store_fingerprints(lake: Lake, events: DataFrame, capacity: int) -> None:
    """Overwrite the ID fingerprints for each date in ``events``, using two to three bytes per ID.

    ``capacity`` is the expected number of IDs in the full history. The first call derives the bit
    width from it, with headroom for five times as many IDs, and stores it with the fingerprints.
    Later calls reuse that width and fail if their capacity requires more bits.
    """
    table = _fingerprint_table(lake)
    bits = get_or_create_int_setting(
        lake.spark,
        table.path,
        _BIT_WIDTH_NAME,
        sketches.required_fingerprint_bits(capacity),
    )
    if bits < sketches.required_fingerprint_bits(capacity, _MAX_FALSE_POSITIVE_RATE):
        raise ValueError(
            f"the {bits}-bit fingerprints in {table.path} cannot hold {capacity} ids"
        )
    with scoped_settings(events.sparkSession, _DELTA_ENCODING_OPTIONS):
        table.write(table.deal(sketches.build_id_fingerprints(events, bits)))


def find_possibly_seen_ids(lake: Lake, events: DataFrame) -> DataFrame:
    """Return IDs in ``events`` that may have appeared on an earlier date, based on stored fingerprints.

    The history is bucketed, so the lookup shuffles only the incoming events' fingerprints.
    """
    table = _fingerprint_table(lake)
    table_folder = Folder(lake.spark, table.path)
    if not table_folder.has(_BIT_WIDTH_NAME):
        raise FileNotFoundError(f"no fingerprints were stored in {table.path}")
    bits = int(table_folder.read_text(_BIT_WIDTH_NAME))
    row_counts = count_rows_by_date(events)
    earlier_partitions = [
        name
        for name in table_folder.glob("dt=*")
        if name < f"dt={max(row_counts, default='')}"
    ]
    matched = table.look_up(
        earlier_partitions,
        sketches.build_id_fingerprints(events, bits),
        sum(row_counts.values()),
    )
    return sketches.find_candidate_duplicates(events, matched, bits)


def _sketch_table(lake: Lake) -> PartitionedTable:
    schema = build_schema(dt=DATE, n_rows=BIGINT, sketch=BINARY)
    return lake.table(f"summaries/{lake.dataset}_id_sketches", schema)


def _fingerprint_table(lake: Lake) -> BucketedTable:
    path = lake.path(f"summaries/{lake.dataset}_id_fingerprints")
    return BucketedTable(
        lake.spark, path, build_schema(dt=DATE, fingerprint=BIGINT), key="fingerprint"
    )
