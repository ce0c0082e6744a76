"""Queries that run each operator on its full input table, as functions of ``(spark, data_dir)``.

Long outputs, such as texts and token ids, are reported as SHA-256 digests, so that runs can be
compared cheaply. Where a result can be expressed in SQL, a DuckDB reference query follows the
function and the tests compare the two.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailylake.llm import bpe
from dailylake.llm.decontamination import contamination_report
from dailylake.llm.html_extraction import extract_main_text
from dailylake.llm.language_id import fit_language_model, identify_languages
from dailylake.llm.license_scan import distinct_labels, scan_licenses
from dailylake.llm.license_templates import MENTION
from dailylake.llm.quality_classifier import fit_quality_model, score_quality
from dailylake.llm.quality_rules import BASE_POLICY, CURRENT_POLICY, evaluate_rules
from dailylake.llm.simhash import near_duplicate_groups
from dailylake.llm.substring_dedup import substring_dedup_report
from dailylake.llm.tables import read_documents, read_table, vocabulary_path
from dailylake.llm.token_counts import TiktokenVocabulary, count_tokens, prose_sections

COUNTING_VOCABULARY = "byte_bpe_50k.tiktoken"
ENCODING_VOCABULARY = "word_bpe_49k.json"


def _windows_sql(size: int) -> str:
    """Build CTEs that split texts and pair each word with the n-gram it starts, if complete."""
    return rf"""
split AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, if(count(*) OVER ahead = {size}, string_agg(word, ' ') OVER ahead, NULL) AS phrase
    FROM words WINDOW ahead AS (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {size - 1} FOLLOWING))"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed per document for being in a 20-word window that occurs earlier."""
    report = substring_dedup_report(read_documents(spark, data_dir), window=20)
    normalized_text = F.trim(F.regexp_replace("text", r"[\t-\r ]{2,}|[\t-\r]", " "))
    return report.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = f"""
WITH {_windows_sql(20)},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1
              AND phrase IS NOT NULL AS is_later
    FROM windows),
judged AS (
    SELECT *, bool_or(is_later) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS goes
    FROM ranked)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id"""


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens by section: first sentence, rest of that line, and body.

    A token that crosses a boundary is assigned to the section containing most of its characters.
    """
    vocabulary = TiktokenVocabulary(vocabulary_path(COUNTING_VOCABULARY))
    counts = count_tokens(
        read_documents(spark, data_dir), vocabulary, prose_sections(), rule="majority"
    )
    counts_by_section = F.map_from_arrays("sections.name", "sections.n_tokens")
    section_cols = (
        counts_by_section[name].alias(f"{name}_tokens")
        for name in ("opening", "lead", "body")
    )
    return counts.select("doc_id", "n_tokens", *section_cols, "n_crossing")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark item count and best match."""
    benchmark = read_table(spark, data_dir, "benchmark")
    report = contamination_report(read_documents(spark, data_dir), benchmark)
    best_match = F.get("matches", 0)
    return report.select(
        "doc_id",
        "contaminated",
        F.size("matches").cast("long").alias("n_items"),
        *(best_match[name].alias(name) for name in ("item_id", "edits", "end_word")),
    )


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules, and base and current policy outcomes."""
    ledger = evaluate_rules(read_documents(spark, data_dir))
    base_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return ledger.select(
        *base_cols,
        (~BASE_POLICY.keeps()).alias("base_failed"),
        CURRENT_POLICY.keeps().alias("kept"),
        F.lit(CURRENT_POLICY.version).alias("policy"),
        *ledger.drop(*base_cols).columns,
    )


BASE_MEASUREMENTS_SQL = rf"""
WITH {_windows_sql(5)},
repeated AS (FROM windows QUALIFY count(phrase) OVER (PARTITION BY doc_id, phrase) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT inside) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS inside FROM repeated)
    GROUP BY doc_id),
lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM split)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       coalesce(lines.n, 0) AS n_dup_lines, coalesce(repeats.n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id) LEFT JOIN lines USING (doc_id)"""


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses; the base columns cover mention-level matches."""
    scan_results = scan_licenses(read_documents(spark, data_dir))
    mentions = F.filter("matches", lambda match: match["confidence"] == MENTION)
    return scan_results.select(
        "doc_id",
        "n_words",
        F.size(mentions).cast("long").alias("n_base"),
        F.array_min(mentions["first_word"]).alias("first_word"),
        F.array_max(mentions["first_word"]).alias("last_word"),
        F.array_join(distinct_labels(mentions), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


LICENSE_MENTIONS_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
mentions AS (
    SELECT doc_id, place::BIGINT - 1 AS place,
           CASE WHEN word || ' ' || lead(word) OVER text = 'cc by' THEN 'cc-by'
                ELSE CASE word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text
                     WHEN 'general public license' THEN 'gpl'
                     WHEN 'all rights reserved' THEN 'reserved' END END AS label
    FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY words.place)
    QUALIFY label IS NOT NULL)
SELECT doc_id, any_value(len(words)) AS n_words, count(label) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN mentions USING (doc_id)
GROUP BY doc_id"""


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` quarter from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.size("spans").cast("long").alias("n_spans"),
        F.array_join(F.array_distinct("spans.lang"), ",").alias("span_langs"),
    )


def predicted_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality, excluding the ``held_out`` third's labels from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(1, of=3)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and its component's minimum id (Hamming distance <= 3)."""
    groups = near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page's main text, text length, and count of words shared with its host."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "n_shared_words")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return encode_with_digests(read_documents(spark, data_dir)).drop("token_ids")


QUERIES = (
    repeated_passages,
    section_token_counts,
    benchmark_contamination,
    quality_ledger,
    license_labels,
    predicted_languages,
    predicted_quality,
    simhash_groups,
    page_texts,
    token_digests,
)


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Tokenize ``docs`` and return the ``token_digests`` columns plus ``token_ids``."""
    vocabulary = bpe.Vocabulary(vocabulary_path(ENCODING_VOCABULARY))
    decimal_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return bpe.encode_and_decode(docs, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(decimal_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the id's CRC-32 modulo ``of`` equals ``fold``; a null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
