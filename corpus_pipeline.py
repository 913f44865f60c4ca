"""Build a training mix from raw documents: filter by quality, deduplicate, decontaminate, redact, and mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory with the labels and the benchmark,
and processes the full output of the previous stage. All but the last preserve their input columns, including extra
ones. Null text is treated as empty, and an empty input produces an empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.decontamination import find_contamination
from riskweave.llm.frames import column, materialize, working_tables
from riskweave.llm.jaccard_join import drop_near_duplicates
from riskweave.llm.mixing import explode_copies
from riskweave.llm.personal_data import find_personal_data, redact
from riskweave.llm.quality_ranking import score_documents
from riskweave.llm.queries import plan_production_mix, train_ranker
from riskweave.llm.tables import read_corpus_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a ranker trained on the labelled documents in ``sf_dir``."""
    scored = score_documents(_pack_columns(docs), train_ranker(spark, sf_dir))
    return scored.where("predicted = 1").select(_unpack_columns(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    flagged = find_contamination(
        _pack_columns(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged.where("NOT contaminated").select(_unpack_columns(docs))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` for the redacted documents."""
    redacted = redact(find_personal_data(_pack_columns(docs)))
    n_chars = F.when(F.size("spans") > 0, F.length("text")).otherwise(
        F.col("given.n_chars")
    )
    return redacted.withColumn(
        "given", F.col("given").withField("n_chars", n_chars)
    ).select(_unpack_columns(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Explode each document into one row per copy in the mix, with a 1-based index in ``copy``."""
    mixed = explode_copies(
        plan_production_mix(
            _pack_columns(docs).withColumn("source", F.col("given.source"))
        )
    )
    return mixed.select(*_unpack_columns(docs.drop("copy")), "copy")


STAGES: list[tuple[str, Stage]] = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with working_tables(spark, "corpus") as checkpoint:
        for _, stage in intermediate_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), "training-mix")


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Select the ID and text, and nest non-text columns in the ``given`` struct so operators cannot overwrite them."""
    return docs.select(
        "doc_id",
        "text",
        F.struct(*map(column, docs.drop("text").columns)).alias("given"),
    )


def _unpack_columns(docs: DataFrame) -> list[Column]:
    return [
        F.col(name) if name == "text" else F.col("given")[name].alias(name)
        for name in docs.columns
    ]
