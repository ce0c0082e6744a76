"""Partition each host's pages into shards of bounded size, and parse them once."""

import json
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from dailylake.llm.arrays import counts_to_offsets
from dailylake.llm.documents import (
    materialize_and_clean_shuffle,
    materialize_in_waves,
    shuffle_partition_count,
    text_of,
)
from dailylake.llm.html_blocks import DomContext, extract_text_blocks
from dailylake.llm.interval_merge import SHARD_KEY_SCHEMA, TOKEN_STREAMS_SCHEMA
from dailylake.llm.words import Words
from dailylake.operators.joins import lookup_join
from dailylake.schemas import BIGINT, BINARY, build_schema

_PARSED_SHARD_SCHEMA = build_schema(TOKEN_STREAMS_SCHEMA, n_pages=BIGINT, layout=BINARY)
_HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
)
# To avoid skew, a page's duplicates are salted across all shards above this fraction of a shard.
_MAX_DUPLICATE_FILL_RATIO = 0.25
# Tokens are compressed once, then stored and shuffled, so a higher compression level pays off.
_ZSTD_LEVEL = 5


class Pages(NamedTuple):
    """The concatenated text blocks of a set of distinct pages from one host."""

    tokens: Words  # per block: its tag, followed by its words
    places: list[DomContext]
    is_links: list[bool]
    first_blocks: np.ndarray

    @classmethod
    def parse(cls, htmls: Iterable[str]) -> "Pages":
        """Split HTML pages into text blocks and tokenize each block."""
        pages = [extract_text_blocks(html) for html in htmls]
        blocks = [block for page in pages for block in page]
        data = b"".join(
            f"<{block.place.tag}> {block.text} ".encode() for block in blocks
        )
        return cls(
            Words.unpack(data, [block.text.count(" ") + 2 for block in blocks]),
            [block.place for block in blocks],
            [block.is_links for block in blocks],
            counts_to_offsets([len(page) for page in pages]),
        )

    @property
    def streams(self) -> Words:
        """The tokens grouped by page."""
        return replace(self.tokens, offsets=self.tokens.offsets[self.first_blocks])

    def texts(self) -> Iterator[bytes]:
        """Return the text of each block as UTF-8 bytes."""
        return self.tokens.phrases(self.tokens.offsets[:-1] + 1, self.tokens.counts - 1)


def build_parsed_shards(
    pages: DataFrame, shard_pages: int, shard_bytes: int, n_waves: int
) -> DataFrame:
    """Shard pages by host and parse them, returning one row per shard.

    Each row has the ``TOKEN_STREAMS_SCHEMA`` columns, the host's ``n_pages``, and the ``layout``
    used by ``read_shard``. Identical HTML is treated as one page and counted in exactly one shard
    of its host. A page without a host gets its own shard. The result is materialized, so reading
    it again does not re-parse the HTML.
    """
    host = F.regexp_extract(F.lower(text_of("url")), _HOST_PATTERN, 1).alias("host")
    page_columns = F.col("page_id").cast("long"), F.make_valid_utf8("url").alias("url")
    rows = pages.select(host, *page_columns, text_of("html").alias("html"))
    rows = rows.withColumn("digest", F.xxhash64("html"))
    row_hash = F.xxhash64("page_id", "url", "digest")

    fill_ratio = F.greatest(
        F.lit(1 / shard_pages), F.octet_length("html") / shard_bytes
    )
    page_aggs = (
        F.sum(fill_ratio).alias("fill"),
        F.count("*").alias("n_rows"),
        F.min(row_hash).alias("first_lot"),
    )
    page_stats = materialize_and_clean_shuffle(
        rows.where("host != ''").groupBy("host", "digest").agg(*page_aggs)
    )
    host_aggs = F.ceil(F.sum("fill")).alias("n_shards"), F.count("*").alias("n_pages")
    large_hosts = materialize_and_clean_shuffle(
        page_stats.groupBy("host").agg(*host_aggs).where("n_shards > 1")
    )
    hot_keys = page_stats.where(
        (F.col("fill") > _MAX_DUPLICATE_FILL_RATIO) & (F.col("n_rows") > 1)
    )
    hot_keys = hot_keys.select("host", "digest", "first_lot")
    enriched = lookup_join(rows, large_hosts, ["host"], "left").fillna({"n_shards": 1})
    enriched = lookup_join(enriched, hot_keys, ["host", "digest"], "left", like=rows)

    is_counted = F.coalesce(row_hash == F.col("first_lot"), F.lit(True))
    host_shard = F.pmod(
        F.when(is_counted, F.col("digest")).otherwise(row_hash), "n_shards"
    )
    shard = F.when(F.col("host") == "", row_hash).otherwise(host_shard).alias("shard")
    sharded = enriched.select("*", shard, is_counted.alias("is_counted")).drop(
        "digest", "first_lot"
    )
    # Cost scales with word count, not the compressed size Spark would use to coalesce partitions.
    n_shards = large_hosts.agg(F.sum("n_shards")).first()[0] or 0
    n_partitions = shuffle_partition_count(pages.sparkSession, n_shards // n_waves)

    def parse_wave(wave: int) -> DataFrame:
        wave_rows = sharded.where(F.pmod(F.xxhash64("host"), F.lit(n_waves)) == wave)
        repartitioned = wave_rows.repartition(n_partitions, *SHARD_KEY_SCHEMA.names)
        return repartitioned.groupBy(*SHARD_KEY_SCHEMA.names).applyInArrow(
            _parse_shards, _PARSED_SHARD_SCHEMA
        )

    return materialize_in_waves(parse_wave, n_waves)


def read_shard(shard: dict) -> tuple[Pages, list[list]]:
    """Deserialize a shard into its pages and each distinct row's id, URL, page index and count."""
    layout = json.loads(zstandard.decompress(shard["layout"]))
    tokens = Words.unpack(zstandard.decompress(shard["tokens"]), layout["block_tokens"])
    distinct_contexts = list(map(DomContext._make, layout["places"]))
    contexts = [distinct_contexts[index] for index in layout["block_places"]]
    pages = Pages(
        tokens, contexts, layout["is_links"], counts_to_offsets(layout["page_blocks"])
    )
    return pages, layout["rows"]


def _parse_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Duplicate rows all hash to the same shard, so count them instead of holding them in memory.
    html_to_index = {}
    counted_pages = set()
    row_counts = Counter()
    for batch in batches:
        for row in batch.to_pylist():
            page_index = html_to_index.setdefault(row["html"], len(html_to_index))
            row_counts[row["page_id"], row["url"], page_index] += 1
            if row["is_counted"]:
                counted_pages.add(page_index)
    pages = Pages.parse(html_to_index)
    context_to_index = {
        context: index for index, context in enumerate(dict.fromkeys(pages.places))
    }
    layout = {
        "rows": [(*row_key, n_rows) for row_key, n_rows in row_counts.items()],
        "page_blocks": np.diff(pages.first_blocks).tolist(),
        "block_tokens": pages.tokens.counts.tolist(),
        "block_places": [context_to_index[context] for context in pages.places],
        "is_links": pages.is_links,
        "places": list(context_to_index),
    }
    shard = {name: row[name] for name in (*SHARD_KEY_SCHEMA.names, "n_shards")} | {
        "tokens": zstandard.compress(pages.tokens.data, _ZSTD_LEVEL),
        "page_tokens": pages.streams.counts,
        "is_counted": [
            page_index in counted_pages for page_index in html_to_index.values()
        ],
        "n_pages": row["n_pages"] or len(html_to_index),
        "layout": zstandard.compress(json.dumps(layout).encode()),
    }
    yield pa.RecordBatch.from_pylist([shard], to_arrow_schema(_PARSED_SHARD_SCHEMA))
