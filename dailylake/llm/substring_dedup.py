"""Exact substring deduplication across a corpus, using super-k-mer partitioning.

A window is a fixed number of consecutive words, and its minimiser is the smallest hash among the
shorter n-grams inside it. Identical windows have the same minimiser, and adjacent windows usually
do too. Each run of windows with one minimiser (a super-k-mer) is therefore shuffled to that
minimiser's bucket as one string, which sends every word about three times instead of once per
window (Deorowicz et al., "KMC 2", 2015). Sorting a bucket then finds its duplicate windows.

Three measures limit skew from frequent passages. Each input chunk is deduplicated before the
shuffle. Windows with a very frequent minimiser are partitioned by their own hash instead.
Buckets are processed incrementally, retaining only first occurrences between flushes.

As the corpus grows, a chunk's payload for each bucket shrinks, eventually to one super-k-mer that
is too short to compress alone. All tasks therefore share a dictionary trained on the corpus.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailylake.filesystem import MIB
from dailylake.llm.arrays import (
    interval_coverage_mask,
    find_duplicate_windows,
    mix,
    offsets_to_segment_ids,
    run_offsets,
    segment_sums,
    sliding_window_extrema,
    rolling_hashes,
)
from dailylake.llm.documents import (
    DOC_KEY,
    split_batches,
    key_columns,
    pack_rows_with_key,
    map_texts,
    materialize_and_clean_shuffle,
    text_of,
)
from dailylake.llm.words import PRESERVE_CASE, Words, concat_utf8, word_bounds
from dailylake.schemas import BIGINT, BINARY, INT, STRING, build_schema
from dailylake.session import get_shuffle_partitions

# The location of a span of words: document key, index of the first word, and word count.
_SPAN_DTYPE = np.dtype(
    [("doc_order", "<i8"), ("text_hash", "<i8"), ("first", "<i4"), ("count", "<i4")]
)
_SPAN_SCHEMA = build_schema(doc_order=BIGINT, text_hash=BIGINT, first=INT, count=INT)
# One chunk's payload for one bucket: spans with their compressed words, or known duplicate spans.
_BUCKET_PAYLOAD_SCHEMA = build_schema(
    bucket=BIGINT, spans=BINARY, words=BINARY, repeats=BINARY
)
_DEDUP_RESULT_SCHEMA = build_schema(n_words=BIGINT, n_removed=BIGINT, text=STRING)

_MINIMISER_WORDS = 6
_CHUNK_BYTES = 4 * MIB
# The fraction of documents sampled to detect frequent minimisers, and the maximum number tracked.
# Both affect only partitioning, never the result.
_SAMPLE_FRACTION = 0.02
_MAX_FREQUENT_MINIMISERS = 1_000_000
# Sizes of the compression dictionary and its training samples; these do not affect the result.
_DICTIONARY_BYTES = 8192
_N_EXCERPTS = 1024
_EXCERPT_BYTES = 512
_PAYLOAD_BATCH_SIZE = 64


def substring_dedup_report(
    docs: DataFrame, window: int = 20, bucket_bytes: int = 6 * MIB
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed`` and the deduplicated ``text`` for each row.

    Words are split on ASCII whitespace and compared verbatim. A word and its trailing whitespace
    are removed if the word is in a window that also occurs earlier: in a document with a smaller
    id, or earlier in the same document. Windows are compared on the input, before any removal.

    Null text is returned empty, and text shorter than a window is unchanged. Rows with the same
    id and text count as one document: they get the same result and do not duplicate each other.
    """
    return _deduplicate_doc_spans(
        docs.select("doc_id", "text"), window, bucket_bytes
    ).select("row.doc_id", *_DEDUP_RESULT_SCHEMA.names)


def deduplicate_substrings(
    docs: DataFrame, window: int = 20, bucket_bytes: int = 6 * MIB
) -> DataFrame:
    """Return ``docs`` with duplicate substrings removed, as in ``substring_dedup_report``.

    Documents with all their words removed are dropped. Documents with none removed are unchanged,
    even if their text is null.
    """
    has_removals = F.col("n_removed") > 0
    text = F.when(has_removals, F.col("text")).otherwise(F.col("row.text"))
    retained_df = _deduplicate_doc_spans(docs, window, bucket_bytes).filter(
        ~has_removals | (F.col("n_removed") < F.col("n_words"))
    )
    return retained_df.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def find_duplicate_spans(
    docs: DataFrame, window: int = 20, bucket_bytes: int = 6 * MIB
) -> DataFrame:
    """Return the spans to remove, keyed by ``DOC_KEY``: ``count`` words starting at ``first``.

    Spans may overlap. ``bucket_bytes`` is roughly how much text a task sorts at a time.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    texts = docs.select(text_of().alias("text"), *key_columns())
    n_tasks = get_shuffle_partitions(docs.sparkSession)
    partitioner = _plan_buckets(texts, window, bucket_bytes, n_tasks)
    # Map-side deduplication depends on the rows in each chunk. Sorting makes it deterministic, so
    # a task retried after executor loss emits the same payloads that some buckets already fetched.
    payloads_df = texts.sortWithinPartitions(*DOC_KEY).mapInArrow(
        partitioner.send, _BUCKET_PAYLOAD_SCHEMA
    )
    partitioned_df = payloads_df.repartitionById(
        n_tasks, (F.col("bucket") % n_tasks).cast("int")
    )
    return partitioned_df.sortWithinPartitions("bucket").mapInArrow(
        partitioner.receive, _SPAN_SCHEMA
    )


@dataclass(frozen=True)
class _Passages:
    """Whole documents or document fragments, each with the span that locates it in the corpus."""

    words: Words
    spans: np.ndarray
    window: int

    @classmethod
    def of_documents(cls, chunk: pa.RecordBatch, window: int) -> "_Passages":
        words = Words.split(chunk["text"])
        spans = np.zeros(len(chunk), _SPAN_DTYPE)
        for name in DOC_KEY:
            spans[name] = chunk[name].to_numpy()
        spans["count"] = words.counts
        return cls(words, spans, window)

    @classmethod
    def unpack(cls, span_bytes: bytes, word_bytes: bytes, window: int) -> "_Passages":
        spans = np.frombuffer(span_bytes, _SPAN_DTYPE)
        return cls(Words.unpack(word_bytes, spans["count"]), spans, window)

    def settle(self) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate windows locally, returning first-occurrence starts and duplicate spans."""
        starts = self.words.window_starts(self.window)
        match_starts, group_offsets = find_duplicate_windows(
            self.words.numbered()[0], starts, self.window
        )
        spans = self._spans_at(match_starts, self.window)
        group_ids = offsets_to_segment_ids(group_offsets)
        order = np.lexsort(
            [spans["first"], spans["text_hash"], spans["doc_order"], group_ids]
        )
        match_starts = match_starts[order]
        spans = spans[order]
        # Identical rows share one representative; the other copies are neither first nor duplicate.
        is_first = np.ones(len(self.words), bool)
        is_first[np.delete(match_starts, group_offsets[:-1])] = False
        duplicate_starts = np.sort(
            match_starts[spans != spans[group_offsets[group_ids]]]
        )
        return starts[is_first[starts]], self.stretches(duplicate_starts)[1]

    def stretches(
        self, starts: np.ndarray, *keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge consecutive windows with equal keys; return each run's first index and its span."""
        runs = run_offsets(
            starts - np.arange(len(starts)), self.words.text_of(starts), *keys
        )
        return runs[:-1], self._spans_at(
            starts[runs[:-1]], np.diff(runs) + self.window - 1
        )

    def pack(
        self, starts: np.ndarray, spans: np.ndarray, sizes: list[int]
    ) -> Iterator[bytes]:
        """Serialize the spans' words for ``unpack``, with ``sizes[i]`` spans in byte string i."""
        phrases = self.words.phrases(starts, spans["count"])
        return (b" ".join([*islice(phrases, size), b""]) for size in sizes)

    def _spans_at(self, starts: np.ndarray, counts: np.ndarray | int) -> np.ndarray:
        passage_ids = self.words.text_of(starts)
        spans = self.spans[passage_ids]
        spans["first"] += starts - self.words.offsets[passage_ids]
        spans["count"] = counts
        return spans


@dataclass(frozen=True)
class _WindowPartitioner:
    """Assigns windows to buckets and implements the map and reduce sides of the shuffle."""

    window: int
    n_buckets: int
    bucket_bytes: int
    frequent: np.ndarray
    dictionary: bytes

    def probe(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the minimiser of every super-k-mer that would be shuffled for these documents."""
        for chunk in split_batches(batches, _CHUNK_BYTES):
            passages = _Passages.of_documents(chunk, self.window)
            starts, _ = passages.settle()
            keys = self._keys(passages.words)[starts]
            run_starts, _ = passages.stretches(starts, keys)
            yield pa.record_batch([keys[run_starts].view(np.int64)], ["minimiser"])

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Map side: convert each chunk of documents into payloads for its target buckets."""
        dictionary = zstandard.ZstdCompressionDict(self.dictionary)
        compressor = zstandard.ZstdCompressor(
            level=1, dict_data=dictionary, write_dict_id=False
        )
        for chunk in split_batches(batches, _CHUNK_BYTES):
            passages = _Passages.of_documents(chunk, self.window)
            starts, duplicates = passages.settle()
            keys = self._keys(passages.words)[starts]
            run_starts, spans = passages.stretches(starts, keys)
            order, offsets, buckets = self._dealt(keys[run_starts])
            packed_words = passages.pack(
                starts[run_starts[order]], spans[order], np.diff(offsets).tolist()
            )
            compressed_words = pa.array(
                map(compressor.compress, packed_words), pa.binary()
            )
            yield _build_payload_batch(
                buckets,
                spans=_serialize_spans(spans[order], offsets),
                words=compressed_words,
            )
            order, offsets, buckets = self._dealt(
                duplicates["doc_order"] ^ duplicates["text_hash"]
            )
            yield _build_payload_batch(
                buckets, repeats=_serialize_spans(duplicates[order], offsets)
            )

    def receive(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Reduce side: yield duplicate spans from payloads, which must be sorted by bucket."""
        for _, payloads in groupby(_iter_payload_rows(batches), itemgetter(0)):
            for spans in self._repeats(payloads):
                yield pa.record_batch(
                    [pa.array(spans[name]) for name in _SPAN_DTYPE.names],
                    _SPAN_SCHEMA.names,
                )

    def _repeats(self, payloads: Iterable[tuple]) -> Iterator[np.ndarray]:
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        )
        spans, words, known_duplicates, remaining_bytes = (
            [],
            [],
            [],
            2 * self.bucket_bytes,
        )

        def deduplicate_buffer() -> tuple[_Passages, np.ndarray, np.ndarray]:
            passages = _Passages.unpack(b"".join(spans), b"".join(words), self.window)
            starts, duplicates = passages.settle()
            return (
                passages,
                starts,
                np.append(
                    duplicates, np.frombuffer(b"".join(known_duplicates), _SPAN_DTYPE)
                ),
            )

        for _, new_spans, new_words, new_duplicates in payloads:
            if remaining_bytes < 0:
                passages, starts, duplicates = deduplicate_buffer()
                yield duplicates
                run_starts, retained_spans = passages.stretches(starts)
                words = list(
                    passages.pack(
                        starts[run_starts], retained_spans, [len(retained_spans)]
                    )
                )
                spans, known_duplicates = [retained_spans.tobytes()], []
                remaining_bytes = max(self.bucket_bytes, len(words[0]))
            if new_duplicates:
                known_duplicates.append(new_duplicates)
            else:
                spans.append(new_spans)
                words.append(decompressor.decompress(new_words))
            remaining_bytes -= len(new_duplicates or words[-1])
        yield deduplicate_buffer()[2]

    def _keys(self, words: Words) -> np.ndarray:
        """Return each window's partition key: its minimiser, or its own hash if that is a hot key."""
        hashes = words.hashes()
        ngram_size = min(_MINIMISER_WORDS, self.window)
        keys = sliding_window_extrema(
            np.minimum, rolling_hashes(hashes, ngram_size), self.window - ngram_size + 1
        )
        if len(self.frequent):
            nearest = self.frequent.take(
                np.searchsorted(self.frequent, keys), mode="clip"
            )
            return np.where(nearest == keys, rolling_hashes(hashes, self.window), keys)
        return keys

    def _dealt(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash-partition keys; return their sort order by bucket, bucket offsets and bucket ids."""
        buckets = (mix(keys) % np.uint64(self.n_buckets)).view(np.int64)
        order = np.argsort(buckets, kind="stable")
        offsets = run_offsets(buckets[order])
        return order, offsets, buckets[order[offsets[:-1]]]


def _build_payload_batch(buckets: np.ndarray, **columns: pa.Array) -> pa.RecordBatch:
    null_columns = dict.fromkeys(
        _BUCKET_PAYLOAD_SCHEMA.names, pa.nulls(len(buckets), pa.binary())
    )
    return pa.record_batch(null_columns | {"bucket": buckets} | columns)


def _serialize_spans(spans: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """Serialize spans into one binary value per pair of consecutive offsets in ``cuts``."""
    offsets = pa.py_buffer((cuts * _SPAN_DTYPE.itemsize).astype(np.int32))
    buffers = [None, offsets, pa.py_buffer(spans.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, buffers)


def _iter_payload_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for offset in range(0, len(batch), _PAYLOAD_BATCH_SIZE):
            columns = batch.slice(offset, _PAYLOAD_BATCH_SIZE).columns
            yield from zip(
                *(column.to_numpy(zero_copy_only=False).tolist() for column in columns)
            )


def _plan_buckets(
    texts: DataFrame, window: int, bucket_bytes: int, n_tasks: int
) -> _WindowPartitioner:
    """Derive the bucket count from corpus size and find minimisers that would fill half a bucket."""
    text_bytes, excerpts = _measure_and_sample_corpus(texts)
    windows_per_run = (max(window - _MINIMISER_WORDS, 0) + 2) / 2
    shuffle_bytes = text_bytes * (1 + (window - 1) / windows_per_run)
    n_buckets = n_tasks * max(1, math.ceil(shuffle_bytes / bucket_bytes / n_tasks))
    no_hot_keys = np.zeros(0, np.uint64)
    partitioner = _WindowPartitioner(
        window,
        n_buckets,
        bucket_bytes,
        no_hot_keys,
        _train_compression_dictionary(excerpts),
    )

    minimisers_df = texts.sample(_SAMPLE_FRACTION, seed=0).mapInArrow(
        partitioner.probe, "minimiser long"
    )
    counts_df = materialize_and_clean_shuffle(
        minimisers_df.groupBy("minimiser").count()
    )
    skew_threshold = counts_df.agg(F.sum("count")).scalar() / (2 * n_buckets)
    frequent_df = counts_df.filter(
        F.col("count") > F.greatest(skew_threshold, F.lit(1))
    )
    hot_keys = (
        frequent_df.orderBy(F.desc("count"))
        .limit(min(2 * n_buckets, _MAX_FREQUENT_MINIMISERS))
        .toArrow()
    )
    return replace(
        partitioner, frequent=np.sort(hot_keys["minimiser"].to_numpy().view(np.uint64))
    )


def _measure_and_sample_corpus(texts: DataFrame) -> tuple[int, list[bytes]]:
    """Return the corpus size in bytes and up to ``_N_EXCERPTS`` sampled excerpts, in one scan."""
    size = F.octet_length("text")
    start = (
        F.pmod("text_hash", F.greatest(size - _EXCERPT_BYTES, F.lit(1))).cast("int") + 1
    )
    excerpt = F.substring(F.col("text").cast("binary"), start, _EXCERPT_BYTES)
    excerpts_df = texts.select(
        "text_hash", size.alias("size"), excerpt.alias("excerpt")
    )
    hash_groups = excerpts_df.groupBy(F.pmod("text_hash", F.lit(_N_EXCERPTS)))
    group_rows = hash_groups.agg(
        F.sum("size"), F.min_by("excerpt", "text_hash")
    ).collect()
    return sum(total for _, total, _ in group_rows), [
        bytes(sample) for *_, sample in sorted(group_rows)
    ]


def _train_compression_dictionary(excerpts: list[bytes]) -> bytes:
    """Train a Zstandard dictionary, or return empty bytes if there is too little training data."""
    # The trainer does not reject every undersized sample: some cause an out-of-bounds read.
    if sum(map(len, excerpts)) < 8 * _DICTIONARY_BYTES:
        return b""
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, excerpts, k=64, d=6, level=1
        )
    except zstandard.ZstdError:
        return b""
    return dictionary.as_bytes()


def _deduplicate_doc_spans(
    docs: DataFrame, window: int, bucket_bytes: int
) -> DataFrame:
    spans_df = materialize_and_clean_shuffle(
        find_duplicate_spans(docs, window, bucket_bytes)
    ).repartition(*DOC_KEY)
    # A document has no more distinct spans than words, which bounds the size of each collect_set.
    doc_spans_df = spans_df.groupBy(*DOC_KEY).agg(
        F.collect_set(F.struct("first", "count")).alias("cuts")
    )
    joined_df = (
        pack_rows_with_key(docs)
        .join(doc_spans_df, DOC_KEY, "left")
        .withColumn("text", F.col("row.text"))
    )
    has_duplicates = F.col("cuts").isNotNull()
    passthrough_row = (
        F.col("row")
        .withField("text", F.when(~has_duplicates, F.col("text")))
        .alias("row")
    )
    return map_texts(
        joined_df,
        _remove_spans_from_texts,
        _DEDUP_RESULT_SCHEMA,
        carry=[passthrough_row],
        inputs=[F.col("cuts")],
    )


def _remove_spans_from_texts(
    texts: pa.Array, cuts: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    data, text_bounds = concat_utf8(texts)
    word_starts, _ = word_bounds(np.frombuffer(data.translate(PRESERVE_CASE), np.uint8))
    offsets = np.searchsorted(word_starts, text_bounds)
    span_starts, span_lengths = (field.to_numpy() for field in cuts.flatten().flatten())
    span_starts = span_starts + np.repeat(
        offsets[:-1], pc.list_value_length(cuts).fill_null(0).to_numpy()
    )
    is_removed = interval_coverage_mask(
        span_starts, span_starts + span_lengths, len(word_starts)
    )

    # Each removal extends to the start of the next word, but not past the end of its text.
    text_ids = offsets_to_segment_ids(offsets)
    runs = run_offsets(is_removed, text_ids)
    is_removed_run = is_removed[runs[:-1]]
    run_starts = runs[:-1][is_removed_run]
    run_ends = runs[1:][is_removed_run]
    byte_ends = np.minimum(
        np.append(word_starts, len(data))[run_ends],
        text_bounds[text_ids[run_starts] + 1] - 1,
    )
    keep_mask = ~interval_coverage_mask(word_starts[run_starts], byte_ends, len(data))
    chars = np.frombuffer(data, np.uint8)
    text_slices = (
        slice(start, end - 1) for start, end in zip(text_bounds, text_bounds[1:])
    )
    deduplicated_texts = [
        chars[text_slice][keep_mask[text_slice]].tobytes() for text_slice in text_slices
    ]
    return np.diff(offsets), segment_sums(is_removed, offsets), deduplicated_texts
