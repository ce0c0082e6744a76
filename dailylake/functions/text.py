"""String expressions for cleansing keys and checking file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dailylake.filesystem import HIDDEN_PREFIXES

# The code points with the Unicode property White_Space, as inclusive ranges.
_WHITE_SPACE_RANGES = (
    (0x0009, 0x000D),
    (0x0020, 0x0020),
    (0x0085, 0x0085),
    (0x00A0, 0x00A0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)
WHITE_SPACE = "".join(
    chr(code_point)
    for first, last in _WHITE_SPACE_RANGES
    for code_point in range(first, last + 1)
)


def empty_as_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def strip_whitespace(column: str) -> Column:
    """Trim leading and trailing Unicode whitespace, returning null if the result is empty."""
    text = F.col(column)
    # Trimming by a character list is slow, so skip it when both ends are printable ASCII.
    last_byte = F.substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(F.lit(b"!"), F.lit(b"~"))
    return F.when(is_trimmed, text).otherwise(
        empty_as_null(F.btrim(text, F.lit(WHITE_SPACE)))
    )


def is_hidden(name: Column | str) -> Column:
    """Check whether Spark and Hadoop skip this file or directory name as hidden."""
    return F.substring(name, 1, 1).isin(*HIDDEN_PREFIXES)
