"""Small test corpora. All texts are synthetic, including the corrupted ones."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailylake.schemas import BIGINT, STRING, build_schema
from dailylake.session import create_small_dataframe

DOCUMENT_SCHEMA = build_schema(doc_id=BIGINT, text=STRING)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "12345 -- 678",
    "nul\x00byte unit\x1fseparator no\u00a0break next\u0085line wide\u3000space",
    "ΟΔΟΣ İstanbul STRASSE ǅ e\u0301 ﬁn",
    "😀😀 👩\u200d👩\u200d👧 𝔘𝔫𝔦 漢字かな",
    "\n\nsame line\nsame line\nsame line \n \n \nsame line\r\n",
    "x" * 100_000,
]
# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "row doc_order text_hash n_words n_removed cuts fingerprint leader copy label matches "
    "contaminated failure_bits score quality features sections token_ids spans host shard "
    "n_shards _input_0 _salt a.b count(1)"
).split()


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` tuples."""
    return create_small_dataframe(spark, rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each conflicting name, with that name as its value."""
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def generate_text(
    seed: int, n_words: int, letters: str = "abcdefghiklmnoprstuw"
) -> str:
    """Generate random words that are very unlikely to collide across seeds."""
    rng = random.Random(str(seed))
    words = ("".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(n_words))
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return the edge-case texts and one very long text, each with a unique ID."""
    return list(enumerate([*EDGE_CASE_TEXTS, generate_text(-7, 30_000)], first_id))
