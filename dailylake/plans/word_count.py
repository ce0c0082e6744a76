"""Count words in a folder of text files and write the counts to an output folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailylake.scratch import materialize

# The only word delimiters besides the space; the text reader handles line endings.
_OTHER_SEPARATORS = "\t\f"


def write_texts(df: DataFrame, column: str, folder: str) -> None:
    """Write the non-null values of a string column as text files in a new folder."""
    # Readers strip a byte-order mark at the start of a file; a leading space preserves it.
    padded_text = F.concat(F.lit(" "), column)
    df.filter(F.col(column).isNotNull()).select(padded_text).write.text(folder)


def count_words(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Write tab-separated word counts to a folder that must not exist yet, and return them.

    Case and punctuation are preserved.
    """
    line = F.col("value")
    for separator in _OTHER_SEPARATORS:
        line = F.replace(line, F.lit(separator), F.lit(" "))
    words = spark.read.text(input_folder).select(
        F.explode(F.split(line, " ")).alias("word")
    )
    counts = (
        words.filter(F.col("word") != "").groupBy("word").agg(F.count("*").alias("cnt"))
    )
    counts = materialize(counts)
    counts.select(F.concat_ws("\t", "word", "cnt")).write.text(output_folder)
    return counts
