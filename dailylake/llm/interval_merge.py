"""Merge per-shard suffix arrays so that repeats are counted across all pages of a host.

Suffixes that start with the same few tokens form one interval of a shard's suffix array. Each
interval is keyed by a 64-bit fingerprint of those tokens and shuffled, with its page count, to one
of the host's buckets, where the counts are summed. A shard therefore emits a substring only once,
however often it occurs, and each bucket receives about as many intervals as one shard contains.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from dailylake.llm.arrays import (
    mix,
    counts_to_offsets,
    run_offsets,
    segment_sums,
    rolling_hashes,
)
from dailylake.llm.documents import materialize_in_waves
from dailylake.llm.words import Words
from dailylake.schemas import BIGINT, BINARY, BOOLEAN, INT, STRING, build_schema

SHARD_KEY_SCHEMA = build_schema(host=STRING, shard=BIGINT)
TOKEN_STREAMS_SCHEMA = build_schema(
    SHARD_KEY_SCHEMA,
    n_shards=BIGINT,  # total number of shards for the host
    tokens=BINARY,  # space-terminated tokens of all pages, zstd-compressed
    page_tokens=ArrayType(BIGINT),
    is_counted=ArrayType(
        BOOLEAN
    ),  # false for a duplicate page that is counted in another shard
)

_BUCKET_COUNTS_SCHEMA = build_schema(
    SHARD_KEY_SCHEMA,
    bucket=BIGINT,
    fingerprints=ArrayType(BIGINT),
    n_pages=ArrayType(INT),
)
# Totals keep the order of the shard's fingerprints, so the fingerprints need not be shuffled back.
_BUCKET_TOTALS_SCHEMA = build_schema(
    SHARD_KEY_SCHEMA, bucket=BIGINT, totals=ArrayType(BIGINT)
)
_PACKED_TOTALS_SCHEMA = build_schema(SHARD_KEY_SCHEMA, totals=BINARY)
_HALF_WIDTH_BITS = np.uint64(32)


@dataclass(frozen=True)
class IntervalMerge:
    """Merges intervals of ``length``-token prefixes, one subset of fingerprints per wave."""

    length: int
    n_waves: int

    def totals(self, shards: DataFrame, n_partitions: int) -> DataFrame:
        """Aggregate ``TOKEN_STREAMS_SCHEMA`` rows into per-shard ``totals`` for ``pages_from``."""
        streams = shards.select(*TOKEN_STREAMS_SCHEMA.names)

        def compute_wave_totals(wave: int) -> DataFrame:
            partial_counts = streams.mapInArrow(
                partial(self._send, wave=wave), _BUCKET_COUNTS_SCHEMA
            )
            buckets = partial_counts.repartition(
                n_partitions, "host", "bucket"
            ).groupBy("host", "bucket")
            bucket_totals = buckets.applyInArrow(
                _sum_fingerprint_counts, _BUCKET_TOTALS_SCHEMA
            ).repartition(n_partitions, *SHARD_KEY_SCHEMA.names)
            packed = bucket_totals.groupBy(*SHARD_KEY_SCHEMA.names).applyInArrow(
                _pack_shard_totals, _PACKED_TOTALS_SCHEMA
            )
            return packed.withColumn("wave", F.lit(wave))

        wave_totals = materialize_in_waves(
            compute_wave_totals, self.n_waves
        ).repartition(n_partitions, *SHARD_KEY_SCHEMA.names)
        totals_by_wave = F.map_from_entries(F.collect_list(F.struct("wave", "totals")))
        return wave_totals.groupBy(*SHARD_KEY_SCHEMA.names).agg(
            totals_by_wave.alias("totals")
        )

    def pages_from(self, streams: Words, totals: Mapping[int, bytes]) -> np.ndarray:
        """Return the host-wide page count of the substring starting at each token of a shard.

        The count is 0 if no other shard contains that substring.
        """
        n_pages = np.zeros(len(streams), np.int64)
        starts, fingerprints, waves = self._suffixes(streams)
        for wave, packed in totals.items():
            suffix_indices = np.flatnonzero(waves == wave)
            unique_fingerprints, interval_ids = np.unique(
                fingerprints[suffix_indices], return_inverse=True
            )
            totals_buffer = zstandard.decompress(packed)
            item_size = len(totals_buffer) // len(unique_fingerprints)
            n_pages[starts[suffix_indices]] = np.frombuffer(
                totals_buffer, f"u{item_size}"
            )[interval_ids]
        return n_pages

    def _suffixes(self, streams: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, fingerprint and wave of each suffix of at least ``length`` tokens."""
        starts = streams.window_starts(self.length)
        fingerprints = mix(rolling_hashes(streams.hashes(), self.length)[starts])
        return starts, fingerprints, fingerprints % np.uint64(self.n_waves)

    def _intervals(self, shard: dict, wave: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted fingerprints of a wave's intervals and the page count of each."""
        streams = Words.unpack(
            zstandard.decompress(shard["tokens"]), shard["page_tokens"]
        )
        starts, fingerprints, waves = self._suffixes(streams)
        suffix_indices = np.flatnonzero(waves == wave)
        is_counted = np.array(shard["is_counted"])
        page_indices = streams.text_of(starts[suffix_indices])
        fingerprints = fingerprints[suffix_indices]
        order = np.argsort(fingerprints, kind="stable")
        deduped = order[run_offsets(fingerprints[order], page_indices[order])[:-1]]
        offsets = run_offsets(fingerprints[deduped])
        return fingerprints[deduped[offsets[:-1]]], segment_sums(
            is_counted[page_indices[deduped]], offsets
        )

    def _send(
        self, batches: Iterator[pa.RecordBatch], wave: int
    ) -> Iterator[pa.RecordBatch]:
        for shard in iter_row_dicts(batches):
            fingerprints, n_pages = self._intervals(shard, wave)
            n_buckets = np.uint64(-(-shard["n_shards"] // self.n_waves))
            buckets = (
                (fingerprints >> _HALF_WIDTH_BITS) * n_buckets >> _HALF_WIDTH_BITS
            ).view(np.int64)
            offsets = run_offsets(buckets)
            key_columns = [
                pa.repeat(shard[name], len(offsets) - 1)
                for name in SHARD_KEY_SCHEMA.names
            ]
            flat_columns = fingerprints.view(np.int64), n_pages.astype(np.int32)
            list_columns = [
                pa.ListArray.from_arrays(offsets, values) for values in flat_columns
            ]
            yield pa.record_batch(
                [*key_columns, buckets[offsets[:-1]], *list_columns],
                _BUCKET_COUNTS_SCHEMA.names,
            )


def iter_row_dicts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Lazily convert rows to dictionaries one at a time, since rows can be large."""
    return (
        batch[row : row + 1].to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )


def _sum_fingerprint_counts(parcels: pa.Table) -> pa.Table:
    fingerprints = _flatten_to_numpy(parcels["fingerprints"])
    n_pages = _flatten_to_numpy(parcels["n_pages"])
    _, group_ids, shard_counts = np.unique(
        fingerprints, return_inverse=True, return_counts=True
    )
    totals = np.bincount(group_ids, n_pages).astype(np.int64) * (shard_counts > 1)
    offsets = counts_to_offsets(
        pc.list_value_length(parcels["fingerprints"]).to_numpy()
    )
    totals_column = pa.ListArray.from_arrays(offsets, totals[group_ids])
    return parcels.select([*SHARD_KEY_SCHEMA.names, "bucket"]).append_column(
        "totals", totals_column
    )


def _pack_shard_totals(answers: pa.Table) -> pa.Table:
    totals = _flatten_to_numpy(answers.sort_by("bucket")["totals"])
    packed = zstandard.compress(
        totals.astype(np.min_scalar_type(totals.max())).tobytes()
    )
    return answers.select(SHARD_KEY_SCHEMA.names)[:1].append_column(
        "totals", pa.array([packed])
    )


def _flatten_to_numpy(list_column: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_column).to_numpy()
