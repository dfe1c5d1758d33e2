"""Route each row to its registered model and score it, for all models in one job.

Models are joined to the rows they score and never collected to the driver, so the query plan does
not depend on the number of models. Functions given ``nodes`` support saved models of all types, as
combined by :func:`classmill.operators.tree_tables.union_models`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from classmill.frames import add_optimizer_barrier
from classmill.functions.sql import quoted
from classmill.operators import metrics, model_columns, registry, tree_tables
from classmill.operators.gate import with_quality_checks
from classmill.operators.grouping import aggregate
from classmill.operators.joins import LookupTable
from classmill.operators.ordered import as_of_lookup
from classmill.operators.quality import (
    MEDIAN_ACCURACY,
    get_complete_rows,
    get_trainable_rows,
)
from classmill.project import Project
from classmill.sources.storage import materialize


def get_production_models(
    events: DataFrame, saved_models: DataFrame, project: Project
) -> DataFrame:
    """Return each production model's name, version and ``model``, which is null if not loadable."""
    production_versions = registry.get_versions_by_alias(events, "production")
    loaded = production_versions.join(
        model_columns.pack_models(saved_models, project), "run_id", "left"
    )
    return loaded.selectExpr(*registry.VERSION_KEY, "model")


def build_loadable_lookup(models: DataFrame) -> LookupTable:
    """Build a lookup of loadable :func:`get_production_models` rows for :func:`score_traffic`."""
    return LookupTable(models.filter("model IS NOT NULL"), ["model_name"])


def score_traffic(
    rows: DataFrame,
    models: LookupTable,
    project: Project,
    nodes: DataFrame | None = None,
) -> DataFrame:
    """Score complete rows that have a matching model, and drop the rest."""
    return tree_tables.score(
        models.join(get_complete_rows(rows, project), "inner"), project, nodes
    )


def route_and_score(
    rows: DataFrame, models: DataFrame, project: Project, nodes: DataFrame | None = None
) -> DataFrame:
    """Score rows by ``model_name`` and add a ``status`` with the reason for any unscored row."""
    joined = LookupTable(models, ["model_name"]).join(rows)
    validated = joined.selectExpr(
        "* EXCEPT (model)",
        f"""CASE WHEN model_version IS NULL THEN 'no_version'
                 WHEN model IS NULL THEN 'not_loadable'
                 WHEN {project.is_complete} THEN 'scored' ELSE 'incomplete' END AS status""",
        f"IF({project.is_complete}, model, NULL) AS model",
    )
    return tree_tables.score(validated, project, nodes)


def replay(
    rows: DataFrame,
    time_column: str,
    events: DataFrame,
    saved_models: DataFrame,
    project: Project,
    nodes: DataFrame | None = None,
) -> DataFrame:
    """Score complete rows with their model's production version as of ``time_column``."""
    promotions = registry.promotions(events).filter(
        "stage = 'production' AND outcome = 'accepted'"
    )
    order = registry.EVENT_ORDER
    history = promotions.join(
        model_columns.pack_models(saved_models, project), "run_id", "left"
    )
    history = history.selectExpr(
        "model_name", *order, "target_version AS model_version", "model"
    )
    joined = as_of_lookup(
        get_complete_rows(rows, project), history, ["model_name"], time_column, order
    )
    return tree_tables.score(joined, project, nodes)


def compare_stages(
    rows: DataFrame,
    events: DataFrame,
    saved_models: DataFrame,
    project: Project,
    nodes: DataFrame | None = None,
) -> DataFrame:
    """Measure agreement between each model's staging and production versions on its rows."""
    alias_targets = registry.get_alias_targets(events)
    version_pairs = materialize(
        alias_targets.filter("staging.model_version <> production.model_version"),
        "pairs",
    )
    packed = model_columns.pack_models(saved_models, project)
    scored = get_complete_rows(rows, project).select(
        "model_name", *map(quoted, project.measurements)
    )
    for stage in registry.STAGES:
        stage_versions = version_pairs.selectExpr("model_name", f"{stage}.*").join(
            packed, "run_id"
        )
        models = stage_versions.selectExpr(
            "model_name", "model_version AS version", "model"
        )
        joined = LookupTable(models, ["model_name"]).join(scored, "inner")
        stage_columns = (
            f"{name} AS {stage}_{name}"
            for name in ("version", "prediction", "confidence")
        )
        passthrough_columns = map(quoted, scored.columns)
        scored = add_optimizer_barrier(
            tree_tables.score(joined, project, nodes).selectExpr(
                *passthrough_columns, *stage_columns
            )
        )
    return aggregate(
        scored,
        ["model_name", "staging_version", "production_version"],
        "count(*) AS n_readings",
        "count_if(staging_prediction <> production_prediction) AS n_changed",
        "count_if(staging_prediction = production_prediction) / count(*) AS agreement",
        *(
            f"avg({stage}_confidence) AS {stage}_confidence"
            for stage in registry.STAGES
        ),
    )


def confidence_quantiles(scored: DataFrame) -> DataFrame:
    """Compute approximate p05, p25 and p50 confidence per model and predicted class."""
    quantiles = (
        f"percentile_approx(confidence, array(0.05, 0.25, 0.5), {MEDIAN_ACCURACY}) AS q"
    )
    summary = aggregate(
        scored, ["model_name", "prediction"], "count(*) AS n_readings", quantiles
    )
    return summary.selectExpr(
        "* EXCEPT (q)", "q[0] AS p05", "q[1] AS p25", "q[2] AS p50"
    )


def revalidate_models(
    saved_models: DataFrame,
    predictions: DataFrame,
    dataset: DataFrame,
    project: Project,
    nodes: DataFrame | None = None,
) -> DataFrame:
    """Rescore each run's holdout rows with its saved model and check the quality thresholds."""
    holdouts = (
        predictions.filter("data_split = 'test'")
        .select("run_id", project.key)
        .distinct()
    )
    labelled = holdouts.join(get_trainable_rows(dataset, project), project.key)
    models = LookupTable(model_columns.pack_models(saved_models, project), ["run_id"])
    scored = tree_tables.score(
        models.join(labelled, "inner"), project, nodes
    ).selectExpr("run_id", f"{quoted(project.label)} AS y_true", "prediction AS y_pred")
    run_metrics = metrics.evaluate(scored, ["run_id"])
    run_metrics = run_metrics.selectExpr(
        "run_id", "n_rows AS test_rows", "accuracy", "macro_f1"
    )
    return with_quality_checks(run_metrics, project.thresholds)
