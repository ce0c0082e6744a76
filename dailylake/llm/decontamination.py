"""Find documents that contain exact or near-duplicate copies of benchmark items.

The benchmark is indexed in blocks of bounded size. Each index is sent in turn to the tasks that
scan the corpus, so the search shuffles no text. See ``edit_search`` for the algorithm.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from dailylake.filesystem import MIB
from dailylake.llm.arrays import build_struct_lists
from dailylake.llm.documents import (
    DOC_KEY,
    key_columns,
    pack_rows_with_key,
    map_texts,
    materialize_and_clean_shuffle,
    text_of,
)
from dailylake.llm.edit_search import PassageIndex, RandomWalks
from dailylake.llm.words import LOWER_ALPHANUMERIC, Words, normalize_texts
from dailylake.operators.joins import can_broadcast
from dailylake.schemas import BIGINT, build_schema

_MATCHES_TYPE = ArrayType(build_schema(edits=BIGINT, item_id=BIGINT, end_word=BIGINT))
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"


@dataclass(frozen=True)
class SearchConfig:
    """Match thresholds and tuning parameters for the contamination search.

    Words are runs of letters and digits, or single characters in scripts without spaces, and
    are compared case-insensitively. An item matches a document span if their word edit distance
    is at most ``max_edit_share`` of the item's length. Items longer than 64 words are split
    evenly into passages, and a match on any passage counts. Items with fewer than
    ``min_item_words`` words, including null ones, are skipped because they would match by chance.

    Every reported match is verified, and exact copies are always found. ``target_recall`` is the
    recall for matches at the maximum allowed edit distance. ``block_bytes`` is the approximate
    amount of benchmark text per index; each block costs one scan of the corpus.
    """

    max_edit_share: float = 0.15
    target_recall: float = 0.95
    min_item_words: int = 5
    block_bytes: int = 2 * MIB


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``matches`` (closest first) for each document.

    ``benchmark`` must have the columns ``item_id`` and ``text``. Each match holds ``edits`` (the
    word edit distance), ``item_id`` and ``end_word`` (its exclusive end offset in the document,
    in words). Null or empty texts are never contaminated, and an empty benchmark matches nothing.
    Both inputs are deduplicated by id and text; null ids are preserved.
    """
    grouped = _matches(docs, benchmark, config).distinct().groupBy("doc_id", *DOC_KEY)
    merged_df = grouped.agg(
        F.array_sort(F.flatten(F.collect_list("matches"))).alias("matches")
    )
    return merged_df.select(
        "doc_id", (F.size("matches") > 0).alias("contaminated"), "matches"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that ``contamination_report`` would not flag, unchanged."""
    matched_df = _matches(docs, benchmark, config).filter(F.size("matches") > 0)
    flagged_keys = materialize_and_clean_shuffle(matched_df.select(*DOC_KEY).distinct())
    flagged_keys = flagged_keys.hint(
        "broadcast" if can_broadcast(flagged_keys) else "merge"
    )
    return (
        pack_rows_with_key(docs)
        .join(flagged_keys, DOC_KEY, "left_anti")
        .select("row.*")
    )


def _matches(docs: DataFrame, benchmark: DataFrame, config: SearchConfig) -> DataFrame:
    """Return one row of matches per row of ``docs`` and benchmark block."""
    if not 0 <= config.max_edit_share < 0.5:
        raise ValueError("the share of edits must be at least 0 and less than a half")
    walks = RandomWalks.for_recall(config.target_recall, config.max_edit_share)
    passthrough_cols = ["doc_id", *key_columns()]
    scans = []
    for items in _iter_benchmark_batches(benchmark, config):
        if scans:
            # A plan retains its index until it runs, so materialize it to keep memory bounded.
            scans[-1] = materialize_and_clean_shuffle(scans[-1])
        index = PassageIndex(_tokenize(items["text"]), walks, config.max_edit_share)
        find_matches = partial(
            _find_benchmark_matches, index=index, item_ids=items["item_id"]
        )
        scans.append(
            map_texts(
                docs,
                find_matches,
                build_schema(matches=_MATCHES_TYPE),
                passthrough_cols,
            )
        )
    no_matches_df = docs.select(
        *passthrough_cols, F.array().cast(_MATCHES_TYPE).alias("matches")
    )
    return reduce(lambda acc, df: acc.union(df), scans or [no_matches_df])


def _iter_benchmark_batches(
    benchmark: DataFrame, config: SearchConfig
) -> Iterator[pa.RecordBatch]:
    items_df = benchmark.select(
        F.col("item_id").cast("long"), text_of().alias("text")
    ).distinct()
    counts_df = map_texts(
        items_df, _count_words, build_schema(n_words=BIGINT), items_df.columns
    )
    valid_df = materialize_and_clean_shuffle(
        counts_df.filter(F.col("n_words") >= max(config.min_item_words, 1))
    )
    text_bytes = valid_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = -(-text_bytes // config.block_bytes)
    for block in range(n_blocks):
        block_df = valid_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        )
        yield from filter(len, block_df.toArrow().combine_chunks().to_batches())


def _tokenize(texts: pa.Array) -> Words:
    spaced_texts = pc.replace_substring_regex(
        normalize_texts(texts), _UNSPACED_SCRIPTS, r" \0 "
    )
    return Words.split(spaced_texts, LOWER_ALPHANUMERIC)


def _count_words(texts: pa.Array) -> list:
    return [_tokenize(texts).counts]


def _find_benchmark_matches(
    texts: pa.Array, index: PassageIndex, item_ids: pa.Array
) -> list[pa.ListArray]:
    text_idx, item_idx, edits, end_word = (
        column.to_numpy() for column in index.search(_tokenize(texts))
    )
    ids = item_ids.take(item_idx)
    return [
        build_struct_lists(
            text_idx, len(texts), edits=edits, item_id=ids, end_word=end_word
        )
    ]
