"""Detect near-duplicate documents with SimHash fingerprints (Charikar, 2002) and ball hashing.

For two fingerprints within a small Hamming distance, flipping half of the differing bits in one
and the rest in the other gives the same variant. Each distinct fingerprint therefore emits its
variants within half the radius, and a shuffle on the variant co-locates every close pair. The
number of distinct fingerprints per variant is bounded by the number of variants per fingerprint,
so group size stays bounded regardless of corpus size or duplicate count.

The variants of a short document take more space than its text, so a large corpus shuffles them in
waves. Each wave processes a subset of the variants and frees its shuffle files before the next.
"""

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailylake.llm.arrays import concat_ranges
from dailylake.llm.documents import (
    DOC_KEY,
    key_columns,
    pack_rows_with_key,
    map_texts,
    materialize_and_clean_shuffle,
    materialize_in_waves,
    shuffle_partition_count,
)
from dailylake.llm.words import LOWER_CASE, Words
from dailylake.operators.components import component_labels
from dailylake.operators.joins import lookup_join
from dailylake.schemas import BIGINT, build_schema
from dailylake.session import get_shuffle_partitions

_SEED = 42
_BITS = 64
# At a distance of 6 a fingerprint would have 43,745 variants, and more than ten times that at 8.
_MAX_DISTANCE = 5
_VARIANTS_PER_TASK = 800_000
# Each wave regenerates all variants before filtering, which only pays off if it keeps many of them.
_MAX_WAVES = 6
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Groups are connected components, with edges between fingerprints that differ in at most
    ``max_distance`` bits. Texts with no words have fingerprint 0 and so form one group. Duplicate
    rows are preserved. ``component_id`` is null only if every id in the group is null.
    """
    grouped = _with_group_representatives(docs, shingle_words, max_distance)
    return grouped.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep only the row with the minimum id in each group from ``near_duplicate_groups``.

    Ties between rows with the same id and text are broken deterministically.
    """
    grouped = _with_group_representatives(docs, shingle_words, max_distance)
    representative_keys = grouped.filter(
        _doc_identity_struct() == F.col("leader")
    ).select(*DOC_KEY)
    tiebreaker = F.col("row").withField("text", F.lit("")).cast("string")
    row_number = F.row_number().over(Window.partitionBy(*DOC_KEY).orderBy(tiebreaker))
    deduplicated = (
        pack_rows_with_key(docs)
        .withColumn("copy", row_number)
        .filter(F.col("copy") == 1)
    )
    return deduplicated.join(representative_keys, DOC_KEY, "left_semi").select("row.*")


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = 3
) -> DataFrame:
    """Return edges that connect all near-duplicates among the distinct ``fingerprint`` values.

    Each pair differs in at most ``max_distance`` bits. Fingerprints that share a variant are
    linked to one hub instead of pairwise, which yields the same connected components.
    """
    if not 0 <= max_distance <= _MAX_DISTANCE:
        raise ValueError(f"the distance must be between 0 and {_MAX_DISTANCE} bits")
    ball_masks, shell_masks = flip_masks(max_distance)
    all_masks = _mask_array(ball_masks + shell_masks)
    fingerprint = F.col("fingerprint")
    # At an odd distance, exactly one of two fingerprints has an even number of set bits.
    row_masks = F.when(F.bit_count(fingerprint) % 2 == 0, all_masks).otherwise(
        _mask_array(ball_masks)
    )
    n_variants = fingerprints.count() * (len(ball_masks) + len(shell_masks) // 2)
    spark = fingerprints.sparkSession
    target_tasks = n_variants // _VARIANTS_PER_TASK
    n_waves = min(max(target_tasks // get_shuffle_partitions(spark), 1), _MAX_WAVES)
    n_partitions = shuffle_partition_count(spark, target_tasks // n_waves)
    repartitioned = fingerprints.repartition(get_shuffle_partitions(spark), fingerprint)

    # Shuffle each variant with its mask index, which is smaller than the source fingerprint.
    exploded = repartitioned.select(fingerprint, F.posexplode(row_masks))
    variants = exploded.select(
        fingerprint.bitwiseXOR(F.col("col")).alias("variant"), "pos"
    )
    source = F.col("variant").bitwiseXOR(all_masks[F.col("pos")])
    hub = F.min(F.when(F.col("pos") < len(ball_masks), source)).over(
        Window.partitionBy("variant")
    )
    is_near_duplicate = F.bit_count(F.col("one").bitwiseXOR(F.col("other"))).between(
        1, max_distance
    )

    def build_wave_edges(wave: int) -> DataFrame:
        wave_variants = variants.filter(
            F.pmod(F.xxhash64("variant"), F.lit(n_waves)) == wave
        )
        candidates = wave_variants.repartition(n_partitions, "variant").select(
            source.alias("one"), hub.alias("other")
        )
        return candidates.filter(is_near_duplicate).distinct()

    return materialize_in_waves(build_wave_edges, n_waves).distinct()


def flip_masks(max_distance: int) -> tuple[list[int], list[int]]:
    """Return XOR masks for the half-distance Hamming ball, and extra masks for an odd distance.

    With 2h + 1 differing bits, one fingerprint has to flip h + 1. At least that many always fall
    in the same half of the fingerprint, so the extra masks need not span both halves.
    """

    def build_masks(bits: range, n_flips: int) -> list[int]:
        return [
            sum(1 << bit for bit in flipped_bits)
            for flipped_bits in combinations(bits, n_flips)
        ]

    radius, is_odd = divmod(max_distance, 2)
    ball_masks = [
        mask
        for n_flips in range(radius + 1)
        for mask in build_masks(range(_BITS), n_flips)
    ]
    halves = (range(_BITS // 2), range(_BITS // 2, _BITS)) if is_odd else ()
    return ball_masks, [
        mask for half in halves for mask in build_masks(half, radius + 1)
    ]


def _mask_array(masks: list[int]) -> Column:
    signed = np.array(masks, np.uint64).view(np.int64).tolist()
    return F.from_json(F.lit(str(signed)), "array<bigint>")


def _doc_identity_struct() -> Column:
    return F.struct(*DOC_KEY, "doc_id")


def _with_group_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``DOC_KEY``, id, fingerprint and group representative (``leader``)."""
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    simhash_fn = partial(_compute_simhashes, shingle_words=shingle_words)
    passthrough_cols = [*key_columns(), "doc_id"]
    fingerprints = materialize_and_clean_shuffle(
        map_texts(docs, simhash_fn, build_schema(fingerprint=BIGINT), passthrough_cols)
    )
    agg_exprs = F.min(_doc_identity_struct()).alias("leader"), F.count("*").alias(
        "n_rows"
    )
    distinct_fingerprints = materialize_and_clean_shuffle(
        fingerprints.groupBy("fingerprint").agg(*agg_exprs)
    )

    edges = find_near_duplicate_edges(
        distinct_fingerprints.select("fingerprint"), max_distance
    )
    labels = component_labels(edges).toDF("fingerprint", "label")
    labelled = distinct_fingerprints.join(labels, "fingerprint", "left")
    duplicates = labelled.filter(F.col("label").isNotNull() | (F.col("n_rows") > 1))
    duplicates = materialize_and_clean_shuffle(
        duplicates.withColumn("label", F.coalesce("label", "fingerprint"))
    )
    representatives = duplicates.groupBy("label").agg(F.min("leader").alias("leader"))
    representative_lookup = materialize_and_clean_shuffle(
        lookup_join(
            duplicates.select("fingerprint", "label"), representatives, ["label"]
        )
    )
    joined = lookup_join(
        fingerprints, representative_lookup.drop("label"), ["fingerprint"], "left"
    )
    return joined.withColumn("leader", F.coalesce("leader", _doc_identity_struct()))


def _compute_simhashes(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray]:
    """Compute each text's SimHash as the strict bitwise majority of its shingles' XXH64 hashes."""
    words = Words.split(texts, LOWER_CASE)
    shingle_sizes = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(shingle_sizes > 0, words.counts - shingle_sizes + 1, 0)
    text_indices = np.repeat(np.arange(len(texts)), n_shingles)
    shingles = words.phrases(
        concat_ranges(words.offsets[:-1], n_shingles), shingle_sizes[text_indices]
    )
    hash_fn = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (hash_fn(shingle, _SEED) for shingle in shingles), "<u8", len(text_indices)
    )

    bit_counts = []
    for byte in hashes.view(np.uint8).reshape(-1, 8).T:
        byte_counts = np.bincount(text_indices * 256 + byte, minlength=256 * len(texts))
        bit_counts.append(byte_counts.reshape(-1, 256) @ _BITS_OF_BYTE)
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return (np.packbits(majority, axis=1, bitorder="little").view("<i8")[:, 0],)
