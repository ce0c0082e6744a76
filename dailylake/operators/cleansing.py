"""Normalize keys so that whitespace or case differences do not split a category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailylake.functions.evaluation import with_columns_evaluated_once
from dailylake.functions.text import strip_whitespace


def cleanse_events(events: DataFrame) -> DataFrame:
    """Trim the event id and category, lowercase the category, and drop rows missing either."""
    normalized_keys = {
        "event_id": strip_whitespace("event_id"),
        "category": F.lower(strip_whitespace("category")),
    }
    return with_columns_evaluated_once(events, **normalized_keys).dropna(
        subset=list(normalized_keys)
    )


def get_rejected_events(events: DataFrame) -> DataFrame:
    """Return the original rows that :func:`cleanse_events` drops, with a rejection ``reason``."""
    reason = F.when(strip_whitespace("event_id").isNull(), "missing id").when(
        strip_whitespace("category").isNull(), "missing category"
    )
    return events.withColumn("reason", reason).filter(F.col("reason").isNotNull())
