"""Build a training corpus from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input columns, regardless of their names. Empty input produces empty
output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from classmill.llm import decontamination, line_dedup, mixing
from classmill.llm.documents import ColumnPassthrough, word_count
from classmill.llm.jaccard_join import ChosenPathJoin
from classmill.llm.language_id import UNDETERMINED, LanguageIdentifier
from classmill.llm.queries import CURRICULUM
from classmill.sources.files import load
from classmill.sources.storage import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is ambiguous between two languages.

    The language identifier is trained on rows with a ``lang`` label. If there are none, all
    documents are dropped.
    """
    passthrough = ColumnPassthrough(docs)
    predictions = LanguageIdentifier.fit(docs).identify(passthrough.rows)
    is_confident = (col("lang_pred") != UNDETERMINED) & ~col("ambiguous")
    return passthrough.restore(predictions.filter(is_confident))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen three-line spans and drop documents that become empty as a result.

    ``n_chars`` is recomputed for modified texts. Null and blank texts pass through unchanged.
    """
    passthrough = ColumnPassthrough(docs, used=("doc_id", "text", "n_chars"))
    deduped_df = line_dedup.remove_repeated_lines(passthrough.rows)
    is_modified = col("n_lines_removed") > 0
    filtered_df = deduped_df.filter(
        ~is_modified | (col("n_lines_removed") < col("n_lines"))
    )
    n_chars = when(is_modified, length("text")).otherwise(col("n_chars"))
    return passthrough.restore(filtered_df.withColumn("n_chars", n_chars))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each cluster of exact and near duplicates."""
    return ChosenPathJoin().keep_first(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain an entire item."""
    passthrough = ColumnPassthrough(docs)
    flagged_df = decontamination.find_contamination(
        passthrough.rows, load(spark, sf_dir, "benchmark")
    )
    return passthrough.restore(flagged_df.filter("NOT contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the corpus in training order, with one row per document occurrence.

    Adds ``epoch`` and ``position``, replacing any input columns with those names. Documents with
    no words are excluded.
    """
    passthrough = ColumnPassthrough(docs, used=("doc_id", "text", "source"))
    schedules = mixing.assign_schedules_round_robin(docs, CURRICULUM)
    mix_plan = mixing.plan_mix(
        passthrough.rows.withColumn("size", word_count()), schedules
    )
    return passthrough.restore(
        mixing.expand_to_training_order(mix_plan), "epoch", "position"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
