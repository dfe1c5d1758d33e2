"""Multinomial logistic regression, fitted with Spark ML and scored with SQL expressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import fmean

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from classmill.functions.sql import array_of, literal
from classmill.models.examples import (
    ClassWeight,
    Examples,
    as_instances,
    choose_num_partitions,
    class_weight_sql,
)
from classmill.operators.scores import with_softmax

# Each optimiser step is a pass with little work per row, so partitions are kept large.
BREAK_EVEN_VALUES = 400_000


@dataclass(frozen=True)
class LinearModel:
    """A linear model with coefficients indexed by class then feature, and an intercept per class."""

    coefficients: Sequence[Sequence[float]]
    intercepts: Sequence[float]

    def importances(self) -> list[float]:
        """Return each feature's mean absolute coefficient."""
        return [fmean(map(abs, weights)) for weights in zip(*self.coefficients)]

    def margins(self, input_cols: Sequence[str]) -> list[str]:
        """Return a SQL expression for the margin of each class."""

        def build_margin_sql(weights: Sequence[float], intercept: float) -> str:
            terms = (
                f"{literal(w)} * {x}" for w, x in zip(weights, input_cols, strict=True)
            )
            return " + ".join([literal(intercept), *terms])

        return list(map(build_margin_sql, self.coefficients, self.intercepts))

    def with_probabilities(self, df: DataFrame, input_cols: Sequence[str]) -> DataFrame:
        return with_softmax(df, self.margins(input_cols))


@dataclass(frozen=True)
class LogisticRegressionLearner:
    """Minimises a penalty on the coefficients plus ``C`` times the weighted log loss.

    The ``l2`` penalty is half their sum of squares and ``l1`` the sum of their absolute values;
    ``elasticnet`` blends the two by ``l1_ratio``, and None is no penalty. Every ``solver`` and
    ``random_state`` leads to the same minimum, so those two are recorded but not used.
    """

    C: float = 1.0
    penalty: str | None = "l2"
    l1_ratio: float | None = None
    fit_intercept: bool = True
    max_iter: int = 1000
    tol: float = 1e-7
    class_weight: ClassWeight = "balanced"
    multi_class: str = "multinomial"
    solver: str = "lbfgs"
    random_state: int = 42

    def __post_init__(self):
        if self.C <= 0:
            raise ValueError("C must be positive")
        if self.penalty not in ("l2", "l1", "elasticnet", None):
            raise ValueError(f"unknown penalty {self.penalty!r}")
        if self.l1_share is None or not 0 <= self.l1_share <= 1:
            raise ValueError("the elasticnet penalty needs an l1_ratio from 0 to 1")
        if self.multi_class not in ("multinomial", "auto"):
            raise ValueError("logistic models are always multinomial")

    @property
    def l1_share(self) -> float:
        return {"l1": 1.0, "elasticnet": self.l1_ratio}.get(self.penalty, 0.0)

    def fit(self, examples: Examples) -> LinearModel:
        weights = examples.class_weights(self.class_weight)
        df = partition_for_fitting(
            examples.rows.drop("key"), examples.size, len(examples.inputs)
        )
        instances_df = as_instances(
            df,
            array_of(examples.inputs),
            "label",
            examples.n_classes,
            class_weight_sql(weights),
        )
        model = self.estimator(examples.total_weight(weights)).fit(instances_df)
        return LinearModel(
            model.coefficientMatrix.toArray().tolist(),
            model.interceptVector.toArray().tolist(),
        )

    def estimator(self, total_weight: float) -> LogisticRegression:
        # Spark ML averages the loss over the total weight, and by default penalises the
        # coefficients of standardised features instead of those of the input features.
        return LogisticRegression(
            family="multinomial",
            regParam=1 / (self.C * total_weight) if self.penalty else 0.0,
            elasticNetParam=self.l1_share,
            fitIntercept=self.fit_intercept,
            standardization=False,
            weightCol="weight",
            maxIter=self.max_iter,
            tol=self.tol,
        )


def partition_for_fitting(df: DataFrame, n_rows: int, n_features: int) -> DataFrame:
    """Repartition a small input into few partitions; leave one that saturates the cluster as is."""
    n_partitions = choose_num_partitions(
        n_rows, max(1, BREAK_EVEN_VALUES // n_features)
    )
    is_small = n_partitions <= 2 * df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_partitions) if is_small else df
