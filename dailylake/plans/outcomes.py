"""Track each logical date's status in a run so that one failed date does not block the others."""

import logging
from collections.abc import Callable
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from dailylake.filesystem import READ_FAILURE_PREFIX
from dailylake.operators.quality import PASSED
from dailylake.schemas import BIGINT, DOUBLE, STRING, build_schema
from dailylake.session import create_small_dataframe

# Per-date statuses, in addition to those returned by the quality gate.
NO_INPUT = "no input"
NESTED_FOLDER = "nested folder"
HEADER_DRIFT = "header drift"
UNREADABLE = "unreadable"
STAGED = "staged"
PUBLISHED = "published"

OUTCOME_SCHEMA = build_schema(
    run_date=STRING, status=STRING, detail=STRING, n_rows=BIGINT, null_rate=DOUBLE
)

log = logging.getLogger(__name__)


class Outcome(NamedTuple):
    """Status of one date, with quality metrics if it reached the quality gate."""

    run_date: str
    status: str
    detail: str
    n_rows: int | None = None
    null_rate: float | None = None

    @property
    def ok(self) -> bool:
        """Whether the date passed every step that was run."""
        return self.status in (PASSED, STAGED, PUBLISHED)

    def __str__(self) -> str:
        return f"{self.run_date}: {self.status} ({self.detail})"


Step = Callable[[list[str]], list[Outcome]]


def run_step(step: Step, dates: list[str]) -> list[Outcome]:
    """Run a step on all dates in one batch and log their outcomes.

    An unreadable file fails the entire Spark job. In that case the dates are bisected to isolate
    the affected date, which is reported as unreadable while the others continue.
    """
    outcomes = _bisect_on_failure(step, sorted(set(dates))) if dates else []
    for outcome in outcomes:
        log.log(logging.INFO if outcome.ok else logging.WARNING, "%s", str(outcome))
    return outcomes


def get_passing_dates(outcomes: list[Outcome]) -> list[str]:
    """Return the dates that can proceed to the next step."""
    return [outcome.run_date for outcome in outcomes if outcome.ok]


def merge_outcomes(earlier: list[Outcome], later: list[Outcome]) -> list[Outcome]:
    """Merge the outcomes of two steps, keeping the latest for each date."""
    return sorted({outcome.run_date: outcome for outcome in earlier + later}.values())


def as_published(outcomes: list[Outcome]) -> list[Outcome]:
    """Return the validation outcomes with passing dates set to ``PUBLISHED``."""
    return [
        outcome._replace(status=PUBLISHED) if outcome.ok else outcome
        for outcome in outcomes
    ]


def outcomes_to_dataframe(spark: SparkSession, outcomes: list[Outcome]) -> DataFrame:
    """Convert outcomes to a DataFrame with one row per date."""
    return create_small_dataframe(spark, outcomes, OUTCOME_SCHEMA)


def _bisect_on_failure(step: Step, dates: list[str]) -> list[Outcome]:
    try:
        return step(dates)
    except (Py4JJavaError, PySparkException) as error:
        if not (message := str(error).partition(READ_FAILURE_PREFIX)[2]):
            raise
    if len(dates) == 1:
        return [
            Outcome(dates[0], UNREADABLE, message.splitlines()[0].partition("] ")[2])
        ]
    middle = len(dates) // 2
    return _bisect_on_failure(step, dates[:middle]) + _bisect_on_failure(
        step, dates[middle:]
    )
