"""Extract the main text of web pages by removing content repeated across a host's pages.

The token streams of a host's pages are concatenated, and a suffix array counts, for each word,
the pages that share a long substring containing it. Text shared by many pages is the site
template; the article is where a page's unique words are concentrated. For large hosts, the suffix
array is built per shard and the counts are then merged.

Repetition alone is not enough: reader comments and rotating ads are unique, a host may have only
one page, and an article may be served at two URLs. So blocks that the markup identifies as page
chrome are also dropped, and an article paragraph is removed only if nearly all pages contain it.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dailylake.filesystem import MIB
from dailylake.llm.arrays import counts_to_offsets, segment_sums
from dailylake.llm.documents import shuffle_partition_count
from dailylake.llm.html_blocks import DomContext
from dailylake.llm.interval_merge import SHARD_KEY_SCHEMA, IntervalMerge, iter_row_dicts
from dailylake.llm.page_shards import Pages, build_parsed_shards, read_shard
from dailylake.llm.suffix_array import count_sharing_streams
from dailylake.llm.words import Words
from dailylake.schemas import BIGINT, STRING, build_schema

_EXTRACTED_SCHEMA = build_schema(
    page_id=BIGINT, url=STRING, text=STRING, n_shared_words=BIGINT
)
_OUTPUT_BATCH_ROWS = 64


@dataclass(frozen=True)
class BoilerplateConfig:
    """Thresholds for classifying repeated text as boilerplate.

    Only substrings of at least ``min_tokens`` words and tags are counted. A block is template text
    if most of its words appear on ``template_share`` of the pages and on at least ``min_pages``
    (``min_article_pages`` for a paragraph in a marked-up article). A block outside the article's
    paragraphs is also dropped if it appears on over ``max_spread`` times as many pages as they do.
    """

    min_tokens: int = 6
    template_share: float = 0.9
    min_pages: int = 3
    min_article_pages: int = 5
    max_spread: float = 1.5


class _ClassifiedBlock(NamedTuple):
    """A ``TextBlock`` with its repetition statistics from the suffix array."""

    text: bytes
    place: DomContext
    is_links: bool
    n_words: int
    own_words: (
        float  # word count, with each word weighted by 1 / (number of pages sharing it)
    )
    is_template: bool


def extract_main_text(
    pages: DataFrame,
    boilerplate: BoilerplateConfig = BoilerplateConfig(),
    shard_pages: int = 400,
    shard_bytes: int = 8 * MIB,
    n_waves: int = 4,
) -> DataFrame:
    """Return each row's ``page_id``, ``url``, main ``text`` from ``html``, and ``n_shared_words``.

    The text is the article's blocks in page order, with single spaces within and between them.
    ``n_shared_words`` counts the page's visible words that fall inside repeated substrings.

    Repeats are counted across all pages of a host. A task holds about ``shard_pages`` pages or
    ``shard_bytes`` of HTML at a time, and the large shuffles run in ``n_waves`` passes, which
    reduces disk usage at the cost of extra scans. None of these three settings affects the result.

    Null or empty HTML yields empty text, and a page without a host is processed on its own. Null
    ids and duplicate rows are preserved, but identical HTML counts as one page. Other columns are
    ignored.
    """
    if min(shard_pages, shard_bytes, n_waves) < 1:
        raise ValueError("shard sizes and the number of waves must be positive")
    shards = build_parsed_shards(pages, shard_pages, shard_bytes, n_waves)
    merge = IntervalMerge(boilerplate.min_tokens, n_waves)
    large_host_shards = shards.filter("n_shards > 1")
    if n_to_merge := large_host_shards.count():
        n_partitions = shuffle_partition_count(
            pages.sparkSession, n_to_merge // n_waves
        )
        totals = merge.totals(large_host_shards, n_partitions).hint("merge")
        shards = shards.repartition(n_partitions, *SHARD_KEY_SCHEMA.names).join(
            totals, SHARD_KEY_SCHEMA.names, "left"
        )
    return shards.mapInArrow(
        partial(_extract_shards, boilerplate=boilerplate, merge=merge),
        _EXTRACTED_SCHEMA,
    )


def extract_host_texts(
    htmls: list[str], boilerplate: BoilerplateConfig
) -> list[tuple[str, int]]:
    """Compute the main text and shared word count for each distinct page of a host, in memory."""
    return _extract_page_texts(Pages.parse(htmls), len(htmls), boilerplate)


def _extract_page_texts(
    pages: Pages,
    n_host_pages: int,
    boilerplate: BoilerplateConfig,
    get_merged_counts: Callable[[Words], np.ndarray] | None = None,
) -> list[tuple[str, int]]:
    tokens = pages.tokens
    streams = pages.streams
    page_offsets = pages.first_blocks
    merged_counts = get_merged_counts(streams) if get_merged_counts else None
    token_ids, _ = streams.numbered()
    page_counts = count_sharing_streams(
        token_ids, streams.offsets, boilerplate.min_tokens, merged_counts
    )

    page_counts = np.delete(page_counts, tokens.offsets[:-1])
    n_words = tokens.counts - 1
    offsets = counts_to_offsets(n_words)
    is_article_paragraph = [
        context.in_article and context.is_paragraph for context in pages.places
    ]
    min_pages = np.where(
        is_article_paragraph, boilerplate.min_article_pages, boilerplate.min_pages
    )
    thresholds = np.maximum(
        min_pages, boilerplate.template_share * n_host_pages
    ).repeat(n_words)
    is_template = 2 * segment_sums(page_counts >= thresholds, offsets) > n_words

    block_stats = (
        n_words.tolist(),
        segment_sums(1 / page_counts, offsets).tolist(),
        is_template.tolist(),
    )
    blocks = list(
        map(_ClassifiedBlock, pages.texts(), pages.places, pages.is_links, *block_stats)
    )
    texts = [
        _select_article_text(blocks[start:end], boilerplate)
        for start, end in pairwise(page_offsets)
    ]
    return list(
        zip(texts, segment_sums(page_counts > 1, offsets[page_offsets]).tolist())
    )


def _select_article_text(
    blocks: list[_ClassifiedBlock], boilerplate: BoilerplateConfig
) -> str:
    """Return the text of the container with the most unique words, plus related unique blocks."""
    blocks = [block for block in blocks if not block.place.is_furniture]
    blocks = [block for block in blocks if block.place.in_main] or blocks
    blocks = [block for block in blocks if block.place.in_article] or blocks
    # If every block is template text, treat the page as one article served at many URLs.
    blocks = [block for block in blocks if not block.is_template] or blocks
    containers = defaultdict(list)
    for index, block in enumerate(blocks):
        if block.place.is_paragraph or not block.is_links:
            containers[block.place.container].append(index)
    if not containers:
        return ""

    def weighted_word_count(*indices: int) -> float:
        return sum(
            blocks[index].own_words for index in indices if not blocks[index].is_links
        )

    main_indices = max(
        containers.values(), key=lambda indices: weighted_word_count(*indices)
    )
    main_context = blocks[max(main_indices, key=weighted_word_count)].place
    spread = sum(blocks[i].n_words for i in main_indices) / sum(
        blocks[i].own_words for i in main_indices
    )

    def is_article_block(index: int, block: _ClassifiedBlock) -> bool:
        context = block.place
        in_main_range = main_indices[0] <= index <= main_indices[-1]
        is_unique = block.n_words / block.own_words <= boilerplate.max_spread * spread
        if context.container == main_context.container:
            if block.is_links and not context.is_paragraph:
                return in_main_range and is_unique
            return is_unique or not context.is_loose or main_context.is_loose
        is_near = (
            in_main_range
            or context.path == main_context.path
            or context.around_table == main_context.container
        )
        return is_unique and not block.is_links and (is_near or context.tag == "h1")

    article_texts = (
        block.text
        for index, block in enumerate(blocks)
        if is_article_block(index, block)
    )
    return b" ".join(article_texts).decode()


def _extract_shards(
    batches: Iterator[pa.RecordBatch],
    boilerplate: BoilerplateConfig,
    merge: IntervalMerge,
) -> Iterator[pa.RecordBatch]:
    types = pa.int64(), pa.string(), pa.string(), pa.int64()
    for shard in iter_row_dicts(batches):
        (pages, source_rows), totals = read_shard(shard), shard.get("totals")
        get_merged_counts = (
            partial(merge.pages_from, totals=dict(totals)) if totals else None
        )
        results = _extract_page_texts(
            pages, shard["n_pages"], boilerplate, get_merged_counts
        )
        rows = [
            (page_id, url, *results[page_index])
            for page_id, url, page_index, _ in source_rows
        ]
        distinct_batch = pa.record_batch(
            list(map(pa.array, zip(*rows), types)), _EXTRACTED_SCHEMA.names
        )
        ends = np.cumsum([n_rows for *_, n_rows in source_rows])
        for start in range(0, ends[-1], _OUTPUT_BATCH_ROWS):
            row_indices = np.arange(start, min(start + _OUTPUT_BATCH_ROWS, ends[-1]))
            yield distinct_batch.take(np.searchsorted(ends, row_indices, "right"))
