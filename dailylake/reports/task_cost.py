"""A linear model of task duration by input size, used to estimate the cost of a hot key."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailylake.schemas import DOUBLE, STRING, build_schema
from dailylake.scratch import materialize
from dailylake.session import create_small_dataframe
from dailylake.sources.event_logs import get_successful_tasks

FEATURES = ("input_bytes", "input_records", "shuffle_bytes", "shuffle_records")
_INTERCEPT_TERM = "overhead"
_MODEL_SCHEMA = build_schema(term=STRING, ms=DOUBLE)


@dataclass(frozen=True)
class TaskCostModel:
    """Cost coefficients in ms per task and per feature unit; empty without training data."""

    costs: dict[str, float]

    @classmethod
    def fit(cls, tasks: DataFrame) -> "TaskCostModel":
        """Fit by weighted least squares, aggregating the normal equations in a single pass.

        Tasks are weighted by inverse duration because variance grows with duration
        and a few stragglers would otherwise dominate the fit.
        """
        terms = _model_terms()
        duration = F.col("duration_ms").cast("double")
        weight = 1 / F.greatest(duration, F.lit(1.0))
        products = [
            F.sum(weight * left * right)
            for left in terms.values()
            for right in (*terms.values(), duration)
        ]
        sums = tasks.agg(*products).first()
        if sums[0] is None:
            return cls({})
        system = np.array(sums).reshape(len(terms), -1)
        # Byte counts and the intercept differ by orders of magnitude; scale them for the solver.
        scale = np.sqrt(np.where(system.diagonal() > 0, system.diagonal(), 1))
        scaled_gram = system[:, :-1] / np.outer(scale, scale)
        coefficients = (
            np.linalg.lstsq(scaled_gram, system[:, -1] / scale, rcond=1e-9)[0] / scale
        )
        # Round the coefficients because their trailing digits depend on summation order.
        return cls(
            {term: float(f"{coef:.4g}") for term, coef in zip(terms, coefficients)}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TaskCostModel":
        """Load a model written by :meth:`save`."""
        return cls(dict(spark.read.schema(_MODEL_SCHEMA).parquet(path).collect()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a small Parquet table. ``path`` must not already exist."""
        create_small_dataframe(
            spark, list(self.costs.items()), _MODEL_SCHEMA
        ).write.parquet(path)

    def predicted_ms(self) -> Column:
        """Predict task duration from the feature columns; return null for an empty model."""
        if not self.costs:
            return F.lit(None).cast("double")
        prediction = sum(
            value * self.costs[term] for term, value in _model_terms().items()
        )
        return F.greatest(F.rint(prediction), F.lit(0.0))


def extract_task_features(lines: DataFrame) -> DataFrame:
    """Extract the duration and model features of each successful task in the event logs."""
    metrics = (
        "input_bytes",
        "input_records",
        "remote_bytes",
        "local_bytes",
        "shuffle_records",
    )
    tasks = get_successful_tasks(lines, *metrics)
    tasks = tasks.withColumn(
        "shuffle_bytes", F.col("remote_bytes") + F.col("local_bytes")
    )
    return tasks.select("log_name", "line_no", "duration_ms", *FEATURES)


def train_and_test(
    lines: DataFrame, model_path: str, holdout_interval: int = 4
) -> DataFrame:
    """Fit and save a model, then predict on a holdout set of the tasks on every n-th log line."""
    tasks = materialize(extract_task_features(lines))
    is_holdout = F.col("line_no") % holdout_interval == 0
    model = TaskCostModel.fit(tasks.filter(~is_holdout))
    model.save(lines.sparkSession, model_path)
    return tasks.filter(is_holdout).select(
        "log_name",
        "line_no",
        F.col("duration_ms").alias("actual_ms"),
        model.predicted_ms().alias("predicted_ms"),
    )


def _model_terms() -> dict[str, Column]:
    return {
        _INTERCEPT_TERM: F.lit(1.0),
        **{name: F.col(name).cast("double") for name in FEATURES},
    }
