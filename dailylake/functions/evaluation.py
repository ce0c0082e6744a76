"""Helpers that avoid repeated evaluation of expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns, evaluating each once per row however often it is referenced.

    With ``withColumns``, predicate pushdown inlines the expression everywhere a filter references
    the new column. A single-row generator prevents this, because the optimizer does not push down
    filters on generator output. Filters on other columns are still pushed down, but the new
    columns are computed even if they are unused.
    """
    values_struct = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    passthrough_columns = [name for name in rows.columns if name not in columns]
    return rows.select(*passthrough_columns, F.inline(F.array(values_struct)))
