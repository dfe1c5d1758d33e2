"""Queries that run each corpus operator with production settings on a dataset's ``documents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit

from classmill.functions.sql import literal
from classmill.llm import decontamination, line_dedup, mixing, secret_scan, suffix_dedup
from classmill.llm.documents import in_fold, word_count
from classmill.llm.jaccard_join import ChosenPathJoin
from classmill.llm.language_id import LanguageIdentifier
from classmill.llm.lm_scoring import LanguageModel
from classmill.llm.toxicity import ToxicityModel
from classmill.sources.files import load
from classmill.sources.storage import materialize

# Weights at the start, middle and end of training. They average 5, 2 and 1: high-weight sources
# dominate early, and low-weight sources ramp up as training progresses.
CURRICULUM = ((6, 5, 4), (1.5, 2, 2.5), (0.5, 1, 1.5))
TOXICITY_THRESHOLD = 0.7


def deduplicate_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate passages of 50 or more words, keeping the first occurrence."""
    return suffix_dedup.remove_repeated_passages(_load_texts(spark, sf_dir))


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = _load_texts(spark, sf_dir)
    held_out = in_fold(1, of=3)
    model = ToxicityModel.fit(docs, load(spark, sf_dir, "labels").filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return ChosenPathJoin().classes(_load_texts(spark, sf_dir))


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words the curriculum samples per document, ordered by first use."""
    docs = load(spark, sf_dir, "documents")
    sizes = materialize(
        docs.select("doc_id", "source", word_count().alias("size")), "sizes"
    )
    plan = mixing.plan_mix(
        sizes, mixing.assign_schedules_round_robin(sizes, CURRICULUM)
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "array_min(positions) AS first_position",
        "array_max(positions) AS last_position",
    ).orderBy(asc_nulls_last("first_position"), "doc_id")


def deduplicate_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line spans, keeping the first occurrence."""
    return line_dedup.remove_repeated_lines(_load_texts(spark, sf_dir))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words that match a benchmark passage, and summarize the matched items."""
    items = load(spark, sf_dir, "benchmark")
    item_ids_csv = "array_join(sort_array(CAST(item_ids AS array<string>)), ',')"
    return decontamination.find_contamination(
        _load_texts(spark, sf_dir), items
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        f"sha2({item_ids_csv}, 256) AS items_sha256",
        "contaminated",
    )


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = load(spark, sf_dir, "documents")
    held_out = in_fold(0, of=5)
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).identify(docs)
    score = col("lang_score").alias("score")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", score, "ambiguous"
    )


def scan_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the spans of likely credentials in each document, with counts per known pattern."""
    kinds = [pattern.kind for pattern in secret_scan.SECRET_PATTERNS]

    def filter_by_kind(*names: str) -> str:
        return f"filter(secrets, s -> array_contains({literal(names)}, s.kind))"

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return secret_scan.find_secrets(_load_texts(spark, sf_dir)).selectExpr(
        "doc_id",
        *(f"bigint(size({filter_by_kind(kind)})) AS n_{kind}" for kind in kinds),
        f"sha2({format_spans(filter_by_kind(*kinds))}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
    )


def score_with_language_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's log probability with a model trained on 90% of the corpus."""
    docs = _load_texts(spark, sf_dir)
    held_out = in_fold(0, of=10)
    model = LanguageModel.fit(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def _load_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load(spark, sf_dir, "documents").select("doc_id", "text")
