"""Queries that run each corpus operator on a full table from the input directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wedgework.llm import recipe
from wedgework.llm.decontamination import flag_contamination
from wedgework.llm.html_text import extract_main_text
from wedgework.llm.license_templates import BASE_PHRASES
from wedgework.llm.licenses import scan_licenses
from wedgework.llm.line_dedup import remove_boilerplate
from wedgework.llm.mixing import assign_copies
from wedgework.llm.neighbors import nearest_neighbors
from wedgework.llm.simhash import cluster_near_duplicates
from wedgework.llm.substring_dedup import remove_duplicate_substrings
from wedgework.llm.tables import read_table
from wedgework.llm.toxicity import score_toxicity

TEXTS_WITHOUT_BOILERPLATE_SQL = r"""
WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')
), keyed AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS key FROM lines
), boilerplate AS (
    SELECT key, true AS is_cut FROM keyed WHERE key <> ''
    GROUP BY key HAVING count(DISTINCT [source]) >= 5
), cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(is_cut) AS n_removed,
        coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (is_cut IS NULL), '') AS kept
    FROM keyed LEFT JOIN boilerplate USING (key) GROUP BY doc_id
)
SELECT doc_id, coalesce(kept, text) AS text,
    coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
"""


def texts_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from every document."""
    docs = read_table(spark, sf_dir, "documents")
    cleaned = remove_boilerplate(docs, site="source", min_sites=5)
    return cleaned.select("doc_id", "text", "n_lines", "n_removed")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, with the best match's item, score and span."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    best_match = F.get("matches", 0)
    return flag_contamination(docs, benchmark).select(
        "doc_id",
        "contaminated",
        F.size("matches").cast("bigint").alias("n_items"),
        F.coalesce(best_match.score, F.lit(0.0)).alias("score"),
        *(best_match[name].alias(name) for name in ("item_id", "start", "stop")),
    )


def token_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write Huffman-coded token files and read back each document's offset, length and checksum."""
    return recipe.export_tokens(read_table(spark, sf_dir, "documents"))


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's licenses and where it names the MIT, Apache or GPL license."""

    def join_labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(spans.label)), ",")

    all_spans = F.col("licenses")
    base_spans = F.col("base")
    base_names = [template.name for template in BASE_PHRASES]
    return (
        scan_licenses(read_table(spark, sf_dir, "documents"))
        .withColumn(
            "base", F.filter(all_spans, lambda span: span.template.isin(base_names))
        )
        .select(
            "doc_id",
            "n_words",
            F.size(base_spans).cast("bigint").alias("n_base"),
            F.array_min(base_spans.start).alias("first_word"),
            F.array_max(base_spans.start).alias("last_word"),
            join_labels(base_spans).alias("base_labels"),
            join_labels(all_spans).alias("labels"),
            F.coalesce(F.array_max(all_spans.score), F.lit(0.0)).alias("score"),
        )
    )


def embedding_neighbors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 10 approximate nearest neighbors of every 100th embedding."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbors(embeddings, F.col("vec_id") % 100 == 0, k=10)


def simhash_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its connected component.

    Documents are connected when their fingerprints are within Hamming distance 4.
    """
    clusters = cluster_near_duplicates(
        read_table(spark, sf_dir, "documents"), **recipe.SIMHASH_PARAMS
    )
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon fitted on 80% of the labels."""
    docs = read_table(spark, sf_dir, "documents")
    return score_toxicity(docs, recipe.fit_toxicity_lexicon(spark, sf_dir)).select(
        "doc_id",
        recipe.is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= recipe.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main content of every web page as plain text."""
    pages = extract_main_text(read_table(spark, sf_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count, with round-robin source weights of 5, 2 and 1."""
    docs = read_table(spark, sf_dir, "documents")
    return assign_copies(docs, recipe.source_weight(), **recipe.MIX_PARAMS).selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead AS n_ahead FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), repeats AS (
    SELECT *, n_ahead = 13 AND min(doc_id) OVER (PARTITION BY phrase) < doc_id AS is_repeat
    FROM windows
), covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS cut
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (cut) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT cut), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 13-word spans seen in earlier documents and return word counts and a text checksum."""
    deduplicated = remove_duplicate_substrings(
        read_table(spark, sf_dir, "documents"), min_words=13
    )
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    digest = F.sha2(F.coalesce(normalized_text, F.lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )
