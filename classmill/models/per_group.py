"""Fit one logistic model per group, for any number of groups with heavily skewed sizes.

Spark ML fits one model per job, which does not scale to thousands of groups, and a plain grouped
UDF would put the largest group in one task. Here every group is hashed into blocks of bounded size.
A single-block group is solved within its task. A larger one is warm-started from its first block,
then refined by Newton steps that aggregate per-block sums. No model is collected to the driver.
"""

from __future__ import annotations

import warnings
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from classmill.frames import cached
from classmill.functions.sql import array_of, literal, quoted
from classmill.models import newton
from classmill.models.partial_sums import as_array
from classmill.operators import model_columns
from classmill.operators.features import FeatureCatalog, FeatureSet
from classmill.operators.grouping import aggregate
from classmill.operators.joins import LookupTable
from classmill.operators.quality import get_complete_rows, get_trainable_rows
from classmill.project import Project
from classmill.sources.storage import materialize

ROWS_PER_BLOCK = 250_000

_SOLVER_STATE_SCHEMA = """trial ARRAY<DOUBLE>, best ARRAY<DOUBLE>, loss DOUBLE, correct DOUBLE, done BOOLEAN,
             reach DOUBLE"""


def fit_per_group(table: DataFrame, project: Project, group_col: str) -> DataFrame:
    """Fit a model per group; return its size, scaler, coefficients, ``loss`` and ``train_accuracy``.

    Each model uses C = 1 and balanced class weights, with measurements standardised within the
    group. A group that is missing a class gets no model.
    """
    n_classes = len(project.classes)
    n_features = len(project.measurements)
    input_cols = [f"x{i}" for i in range(n_features)]
    train_df = get_trainable_rows(table, project, [group_col]).selectExpr(
        f"{quoted(group_col)} AS grp",
        f"{quoted(project.key)} AS key",
        f"int({quoted(project.label)}) AS label",
        *(
            f"{quoted(name)} AS {x}"
            for name, x in zip(project.measurements, input_cols)
        ),
    )
    groups_df = aggregate(
        train_df.filter("grp IS NOT NULL"),
        ["grp"],
        "count(*) AS n_rows",
        f"ceil(count(*) / {ROWS_PER_BLOCK}) AS blocks",
        array_of(f"count_if(label = {label})" for label in range(n_classes))
        + " AS class_rows",
        array_of(f"avg({x})" for x in input_cols) + " AS centers",
        array_of(f"coalesce(nullif(stddev_pop({x}), 0), 1)" for x in input_cols)
        + " AS scales",
    ).selectExpr("*", "bigint(size(array_remove(class_rows, 0))) AS n_classes")
    groups_df = materialize(groups_df, "groups")

    trainable_groups_df = groups_df.filter(f"n_classes = {n_classes}")
    joined_df = LookupTable(trainable_groups_df, ["grp"]).join(train_df, "inner")
    examples_df = joined_df.selectExpr(
        "grp",
        "blocks",
        "pmod(xxhash64(key), blocks) AS block",
        "label",
        f"n_rows / ({n_classes} * class_rows[label]) AS weight",
        *(
            f"({x} - centers[{i}]) / scales[{i}] AS {x}"
            for i, x in enumerate(input_cols)
        ),
    )
    fitted_df = groups_df.join(
        _solve_groups(examples_df, trainable_groups_df, n_classes), "grp", "left"
    )

    offsets = range(0, n_classes * (n_features + 1), n_features + 1)
    coefficients = array_of(
        f"slice(best, {offset + 1}, {n_features})" for offset in offsets
    )
    intercepts = array_of(f"best[{offset + n_features}]" for offset in offsets)
    return fitted_df.selectExpr(
        f"grp AS {quoted(group_col)}",
        "n_rows",
        "n_classes",
        "centers",
        "scales",
        f"IF(best IS NULL, NULL, {coefficients}) AS coefficients",
        f"IF(best IS NULL, NULL, {intercepts}) AS intercepts",
        "loss",
        "correct / n_rows AS train_accuracy",
    )


def score_per_group(
    rows: DataFrame, models_df: DataFrame, project: Project, group_col: str
) -> DataFrame:
    """Score complete rows with their group's model; scores are null for groups without a model."""
    feature_set = FeatureSet.of_columns(project.measurements)
    catalog = FeatureCatalog(
        feature_set.definitions, {feature_set.group: feature_set.names}
    )
    project = replace(project, catalog=catalog)
    fitted_df = models_df.selectExpr(
        "*", f"{literal(feature_set.group)} AS feature_group"
    )
    lookup = LookupTable(
        model_columns.pack_models(fitted_df, project, group_col), [group_col]
    )
    return model_columns.score(lookup.join(get_complete_rows(rows, project)), project)


def _solve_groups(
    examples_df: DataFrame, groups_df: DataFrame, n_classes: int
) -> DataFrame:
    schema = f"{groups_df.select('grp').schema.toDDL()}, {_SOLVER_STATE_SCHEMA}"

    def solve_block(block: pa.Table) -> pa.Table:
        x, labels, weights = _unpack_block(block)
        state = newton.solve(x, labels, weights * block["blocks"][0].as_py(), n_classes)
        return _state_to_row(state, block["grp"][:1])

    single_block_states_df = (
        examples_df.filter("blocks = 1")
        .groupBy("grp")
        .applyInArrow(solve_block, schema)
    )
    large_groups_df = groups_df.filter("blocks > 1").select("grp", "blocks")
    if large_groups_df.isEmpty():
        return single_block_states_df
    with cached(
        examples_df.filter("blocks > 1").repartition("grp", "block")
    ) as blocks_df:
        warm_start_df = (
            blocks_df.filter("block = 0")
            .groupBy("grp")
            .applyInArrow(solve_block, schema)
        )
        states_df = warm_start_df.selectExpr(
            "grp",
            "best AS trial",
            "best",
            "double('inf') AS loss",
            "correct",
            "FALSE AS done",
            "reach",
        )
        states_df = materialize(states_df, "searches")
        for _ in range(newton.MAX_STEPS):
            updated_df = _run_newton_step(
                blocks_df, large_groups_df, states_df.filter("NOT done"), n_classes
            )
            states_df = materialize(
                states_df.filter("done").union(updated_df), "searches"
            )
            if states_df.filter("NOT done").isEmpty():
                break
        else:
            warnings.warn(f"some groups did not converge in {newton.MAX_STEPS} steps")
    return single_block_states_df.union(states_df)


def _run_newton_step(
    blocks_df: DataFrame, groups_df: DataFrame, states_df: DataFrame, n_classes: int
) -> DataFrame:
    """Evaluate each group's trial parameters on all of its blocks and update its solver state."""

    def evaluate_block(block: pa.Table, trial: pa.Table) -> pa.Table:
        sums = newton.compute_loss_and_derivatives(
            *_unpack_block(block), np.array(trial["trial"][0].as_py())
        )
        group_keys = pa.repeat(trial["grp"][0], len(sums))
        return pa.table(
            {"grp": group_keys, "place": np.arange(len(sums)), "value": sums}
        )

    def update_state(totals: pa.Table, state_row: pa.Table) -> pa.Table:
        _, trial, best, *other_fields = state_row.to_pylist()[0].values()
        state = newton.NewtonState(np.array(trial), np.array(best), *other_fields)
        sums = totals.sort_by("place")["value"].to_numpy()
        return _state_to_row(state.advanced(sums, n_classes), state_row["grp"])

    trials_df = states_df.join(groups_df, "grp").selectExpr(
        "grp", "trial", "explode(sequence(0L, blocks - 1)) AS block"
    )
    active_blocks_df = LookupTable(states_df.select("grp"), ["grp"]).join(
        blocks_df, "inner"
    )
    blocks_with_trials = active_blocks_df.groupBy("grp", "block").cogroup(
        trials_df.groupBy("grp", "block")
    )
    schema = f"{groups_df.select('grp').schema.toDDL()}, place BIGINT, value DOUBLE"
    partial_df = blocks_with_trials.applyInArrow(evaluate_block, schema)
    totals_df = aggregate(partial_df, ["grp", "place"], "sum(value) AS value")
    totals_with_states = totals_df.groupBy("grp").cogroup(states_df.groupBy("grp"))
    return totals_with_states.applyInArrow(update_state, states_df.schema)


def _unpack_block(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    x = as_array([block[name] for name in block.column_names if name.startswith("x")])
    return x, block["label"].to_numpy(), block["weight"].to_numpy()


def _state_to_row(state: newton.NewtonState, group_key: pa.ChunkedArray) -> pa.Table:
    return pa.table(
        {"grp": group_key, **{name: [value] for name, value in vars(state).items()}}
    )
