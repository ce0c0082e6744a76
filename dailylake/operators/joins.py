"""Joins that handle skewed keys.

A shuffle join sends all rows of a key to one task. To avoid this, the lookup table is broadcast
if its measured size is small enough. Otherwise, hot keys are salted across several tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from dailylake.filesystem import MIB
from dailylake.operators.aggregate import salt_column
from dailylake.session import get_shuffle_partitions, create_small_dataframe

BROADCAST_LIMIT_BYTES = 32 * MIB
HASH_LIMIT_BYTES = 64 * MIB
# Fraction of rows sampled to detect hot keys. It affects only the plan, never the result.
_SAMPLE_FRACTION = 0.02


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Perform a skew-resistant inner or left join against a ``lookup`` of any size.

    ``lookup`` is computed twice, so materialize it first if it is expensive. ``like`` is a cheaper
    DataFrame with roughly the same key distribution as ``facts``, used to detect hot keys.
    """
    if can_broadcast(lookup, broadcast_limit):
        return facts.join(F.broadcast(lookup), list(keys), how)
    return salted_join(facts, lookup, keys, how, like)


def can_broadcast(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Check whether broadcasts are enabled and ``df`` is at most ``limit`` bytes uncompressed."""
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    return (df.agg(F.sum(_estimate_row_bytes(df))).first()[0] or 0) <= limit


def choose_shuffle_join_hint(
    lookup: DataFrame, keys: Sequence[str], limit: int = HASH_LIMIT_BYTES
) -> str:
    """Return the join hint 'shuffle_hash' if it is safe, otherwise 'merge'.

    A hash join neither sorts nor buffers the fact rows, but it cannot spill. It is therefore
    chosen only if no shuffle partition of ``lookup`` exceeds ``limit`` bytes uncompressed.
    """
    partition_id = F.pmod(
        F.hash(*keys), F.lit(get_shuffle_partitions(lookup.sparkSession))
    )
    sizes = lookup.groupBy(partition_id).agg(
        F.sum(_estimate_row_bytes(lookup)).alias("size")
    )
    return (
        "shuffle_hash"
        if (sizes.agg(F.max("size")).first()[0] or 0) <= limit
        else "merge"
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys with over half an average partition's rows, and their salt count (``_salts``).

    Fewer than two keys per shuffle partition can be that large, which bounds the result. It
    is collected here so that both sides of a join, and every retry, see the same keys.
    """
    spark = df.sparkSession
    counts = df.select(*keys).sample(_SAMPLE_FRACTION, seed=0).groupBy(*keys).count()
    rows_per_salt = counts.agg(F.sum("count")).scalar() / (
        2 * get_shuffle_partitions(spark)
    )
    n_salts = F.ceil(F.col("count") / rows_per_salt).cast("int").alias("_salts")
    hot_keys = counts.select(*keys, n_salts).filter(F.col("_salts") > 1)
    return create_small_dataframe(spark, hot_keys.collect(), hot_keys.schema)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
    method: str = "merge",
) -> DataFrame:
    """Perform a shuffle join that salts hot keys and replicates only their lookup rows.

    Null keys never match, but a left join retains them, so they are salted as well.
    ``method`` is one of the hints returned by :func:`choose_shuffle_join_hint`.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is 'inner' or 'left', not {how!r}")
    hot_keys = find_hot_keys(facts if like is None else like, keys)
    hot_keys = F.broadcast(hot_keys.select(F.struct(*keys).alias("_hot_key"), "_salts"))
    n_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(hot_keys, F.struct(*keys) == F.col("_hot_key"), "left")
        return joined.select(*df.columns, salt.alias("_salt"))

    salted_facts = add_salt(facts, salt_column(facts, n_salts))
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    # Force the join strategy, since Spark's size estimate for the lookup ignores replication.
    return salted_facts.join(
        replicated_lookup.hint(method), [*keys, "_salt"], how
    ).drop("_salt")


def _estimate_row_bytes(df: DataFrame) -> Column:
    return sum(
        (_estimate_value_bytes(field) for field in df.schema), F.lit(8).cast("long")
    )


def _estimate_value_bytes(field: StructField) -> Column:
    value = F.col(field.name)
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        # An element takes at least two characters as JSON and at most 16 bytes on top of its text.
        return F.coalesce(F.octet_length(F.to_json(value)).cast("long") * 8, F.lit(8))
    if isinstance(field.dataType, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(value).cast("long") + 16, F.lit(8))
    return F.lit(8)
