"""Order-independent summation of doubles.

Floating-point addition is not associative, so the low-order bits of a plain ``sum`` vary with
partitioning, salting and shuffle block arrival order, and reruns of a date are not reproducible.
This module splits each value into integer counts of blocks (2^24), units and millionths, which
sum exactly, plus a remainder that is zero for values with up to six decimal places. Unlike a cast
to decimal, this preserves very large, very small and non-finite values. It also needs only
fixed-width aggregation buffers, so the aggregate stays in whole-stage codegen.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dailylake.schemas import BIGINT, DOUBLE, build_schema

PARTIAL_SUM_SCHEMA = build_schema(
    blocks=DOUBLE, units=BIGINT, millionths=BIGINT, remainder=DOUBLE
)

_BLOCK_SIZE_SQL = "16777216D"
_PARTIAL_SUM_FIELDS = PARTIAL_SUM_SCHEMA.names


def stable_sum(column: str) -> Column:
    """Aggregate a double column into the sum of its non-null values, or null if there are none."""
    return _total(*_partial_sum_exprs(column))


def partial_sum(column: str) -> Column:
    """Aggregate a column into an unrounded partial sum for :func:`finalize_partial_sums`."""
    fields = ", ".join(
        f"{expr} AS {name}"
        for name, expr in zip(_PARTIAL_SUM_FIELDS, _partial_sum_exprs(column))
    )
    return F.expr(f"struct({fields})")


def merge_partial_sums(column: str) -> Column:
    """Aggregate partial sums into a single partial sum."""
    return F.struct(
        *(F.sum(F.col(column)[name]).alias(name) for name in _PARTIAL_SUM_FIELDS)
    )


def finalize_partial_sums(column: str) -> Column:
    """Aggregate partial sums into a total equal to :func:`stable_sum` over the original rows."""
    return _total(*(f"sum(`{column}`.{name})" for name in _PARTIAL_SUM_FIELDS))


def _partial_sum_exprs(column: str) -> tuple[str, str, str, str]:
    blocks = f"rint(`{column}` / {_BLOCK_SIZE_SQL})"
    block_offset = f"nanvl(`{column}` - {blocks} * {_BLOCK_SIZE_SQL}, 0D)"
    scaled_offset = f"bigint(rint({block_offset} * 1e6))"
    return (
        f"sum({blocks})",
        f"sum({scaled_offset} div 1000000)",
        f"sum({scaled_offset} % 1000000)",
        f"sum({block_offset} - {scaled_offset} / 1e6)",
    )


def _total(blocks: str, units: str, millionths: str, remainder: str) -> Column:
    return F.expr(
        f"{blocks} * {_BLOCK_SIZE_SQL} + (({units} * 1e6 + {millionths}) / 1e6 + {remainder})"
    )
