"""Sort keys for selecting a whole row with ``min``, which supports map-side partial aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last_sort_key(*columns: str) -> Column:
    """Build a struct that sorts by ``columns`` in order, nulls last, with each as a named field."""
    fields = []
    for name in columns:
        fields += [F.isnull(name).alias(f"_{name}_is_null"), F.col(name)]
    return F.struct(*fields)
