"""Run each corpus operator on a data directory with production settings and return a compact per-row report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.decontamination import find_contamination
from riskweave.llm.html_extraction import extract_articles
from riskweave.llm.identifiers import FIXED_FORMAT_TYPES
from riskweave.llm.jaccard_join import near_duplicate_groups
from riskweave.llm.license_templates import KEY_PHRASES, TEMPLATES
from riskweave.llm.licenses import scan_licenses
from riskweave.llm.mixing import round_robin_weights, plan_mix
from riskweave.llm.personal_data import find_personal_data
from riskweave.llm.quality_ranking import (
    Ranker,
    fit_ranker_from_labels,
    score_documents,
)
from riskweave.llm.quality_rules import apply_rules, learn_rules
from riskweave.llm.suffix_dedup import remove_repeats
from riskweave.llm.tables import read_corpus_table


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout split, whose labels are excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").where(~is_held_out())


def train_ranker(spark: SparkSession, data_dir: str) -> Ranker:
    return fit_ranker_from_labels(
        read_corpus_table(spark, data_dir, "documents"),
        read_training_labels(spark, data_dir),
    )


def plan_production_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 150% of the corpus's words, with round-robin weights 3, 1, 2 and at most two epochs per source."""
    return plan_mix(docs, round_robin_weights([3, 1, 2]), budget=1.5, max_epochs=2)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in duplicated 400-byte substrings, with a hash of the remaining text."""
    return _build_removal_report(
        remove_repeats(read_corpus_table(spark, data_dir, "documents"))
    )


def repeat_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend :func:`repeated_strings` with a ``has_repeats`` flag for duplicates of 400 bytes or over 50 words."""
    deduplicated = remove_repeats(
        read_corpus_table(spark, data_dir, "documents"), min_words=51
    )
    has_repeats = (F.col("n_removed") > 0) | (F.size("repeated_passages") > 0)
    return _build_removal_report(deduplicated, has_repeats.alias("has_repeats"))


def _build_removal_report(deduplicated: DataFrame, *extra_cols: Column) -> DataFrame:
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        *extra_cols,
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text counts and whether it passes the base and learned quality rules."""
    docs = read_corpus_table(spark, data_dir, "documents")
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    results = apply_rules(
        docs, learn_rules(docs, read_training_labels(spark, data_dir))
    )
    return results.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the production mix, with its source's size and target."""
    mix_plan = plan_production_mix(read_corpus_table(spark, data_dir, "documents"))
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a ranker trained without the held-out labels."""
    scored = score_documents(
        read_corpus_table(spark, data_dir, "documents"), train_ranker(spark, data_dir)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a hash of each document's fixed-format PII spans, and all its spans as kind:start:end."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    fixed_kinds = [pii_type.name for pii_type in FIXED_FORMAT_TYPES]
    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in fixed_kinds
        ),
        F.sha2(
            _format_records(filter_spans(*fixed_kinds), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_records(F.col("spans"), "kind", "start", "end").alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group, using a Jaccard threshold of 0.75 on five-word shingles."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "component_size")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and list its matches as item:start:end:edits."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "contaminated",
        F.size("matches").cast("long").alias("n_matches"),
        _format_records(F.col("matches"), "item_id", "start", "end", "edits").alias(
            "matches"
        ),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    articles = extract_articles(read_corpus_table(spark, data_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the positions of licence key phrases in each document and the labels of all its licence matches."""
    key_phrase_ids = [TEMPLATES.index(phrase) for phrase in KEY_PHRASES]
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned.withColumn(
        "base",
        F.filter("matches", lambda match: match["template"].isin(key_phrase_ids)),
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def _format_records(records: Column, *fields: str) -> Column:
    """Format an array of structs as a comma-separated string, with colons between fields."""
    return F.array_join(
        F.transform(
            records, lambda record: F.concat_ws(":", *(record[name] for name in fields))
        ),
        ",",
    )
