"""Versioned feature definitions, evaluated in a single projection."""

from __future__ import annotations

import warnings
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from graphlib import CycleError, TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from classmill.frames import collect_bounded, require_columns
from classmill.functions.numeric import finite_or_null, product, ratio
from classmill.functions.sql import quoted

MAX_DEFINITIONS = 100_000

# Maps each derivation to its formula and operand count; None allows any number of operands.
DERIVATIONS: dict[str, tuple[Callable[..., str], int | None]] = {
    "ratio": (ratio, 2),
    "product": (product, None),
}


def _measurement(name: str) -> str:
    return finite_or_null(quoted(name))


@dataclass(frozen=True)
class Feature:
    """A versioned feature, read from a source column or derived from other features and columns."""

    name: str
    version: int = 1
    status: str = "local"
    source_column: str | None = None
    derivation: str | None = None
    operands: tuple[str, ...] = ()

    def __post_init__(self):
        object.__setattr__(self, "operands", tuple(self.operands or ()))

    @property
    def inputs(self) -> tuple[str, ...]:
        return self.operands if self.derivation else ()


@dataclass(frozen=True)
class FeatureSet:
    """Feature names in slot order, with all required definitions in topological order."""

    group: str
    names: tuple[str, ...]
    definitions: tuple[Feature, ...]

    @classmethod
    def of_columns(cls, columns: Sequence[str]) -> FeatureSet:
        """Create one feature per source column, named after the column."""
        return cls(
            "columns",
            tuple(columns),
            tuple(Feature(c, source_column=c) for c in columns),
        )

    @classmethod
    def from_dict(cls, data: Mapping) -> FeatureSet:
        definitions = tuple(Feature(**fields) for fields in data["definitions"])
        return cls(data["group"], tuple(data["names"]), definitions)

    @property
    def version(self) -> str:
        return f"v{max(feature.version for feature in self.definitions)}"

    @property
    def source_columns(self) -> list[str]:
        defined = {feature.name for feature in self.definitions}
        direct = [
            f.source_column
            for f in self.definitions
            if f.source_column and not f.derivation
        ]
        operands = [
            name for f in self.definitions for name in f.inputs if name not in defined
        ]
        return list(dict.fromkeys(direct + operands))

    def expressions(self, column_sql: Callable[[str], str] = _measurement) -> list[str]:
        """Return a SQL expression per feature. ``column_sql`` maps a source column name to SQL."""
        exprs: dict[str, str] = {}
        for feature in self.definitions:
            if feature.derivation:
                formula, _ = DERIVATIONS[feature.derivation]
                operands = (
                    exprs.get(name) or column_sql(name) for name in feature.operands
                )
                exprs[feature.name] = formula(*operands)
            elif feature.source_column:
                exprs[feature.name] = column_sql(feature.source_column)
            else:
                exprs[feature.name] = "double(NULL)"
        return [exprs[name] for name in self.names]

    def select(self, df: DataFrame, passthrough_cols: Sequence[str] = ()) -> DataFrame:
        """Select ``passthrough_cols`` followed by the feature columns."""
        require_columns(df, self.source_columns)
        features = (
            f"{sql} AS {quoted(name)}"
            for name, sql in zip(self.names, self.expressions())
        )
        return df.selectExpr(*map(quoted, passthrough_cols), *features)

    def annotate(self, df: DataFrame) -> DataFrame:
        """Attach each feature's version and status as column metadata, which Parquet preserves."""
        metadata = {
            f.name: {"version": f.version, "status": f.status} for f in self.definitions
        }
        return df.withColumns(
            {
                name: col(quoted(name)).alias(name, metadata=metadata[name])
                for name in self.names
            }
        )


class FeatureCatalog:
    """A catalog of feature definitions and named, ordered feature groups."""

    def __init__(
        self, features: Iterable[Feature], groups: Mapping[str, Sequence[str]]
    ):
        self.features = {feature.name: feature for feature in features}
        self.groups = {group: tuple(names) for group, names in groups.items()}

    @classmethod
    def from_table(cls, specs_df: DataFrame) -> FeatureCatalog:
        """Load definitions from a table with the ``schemas.FEATURE_SPECS`` schema."""
        features, members = [], defaultdict(list)
        for row in collect_bounded(specs_df, MAX_DEFINITIONS, "feature definitions"):
            metadata = (row.feature_name, row.feature_version, row.feature_status)
            features.append(
                Feature(*metadata, row.source_column, row.derivation, row.operands)
            )
            for group, slot in row.member_of:
                members[group].append((slot, row.feature_name))
        return cls(
            features,
            {group: [n for _, n in sorted(members[group])] for group in members},
        )

    def with_status(self, status: str) -> list[Feature]:
        return [
            feature for feature in self.features.values() if feature.status == status
        ]

    def group(self, name: str) -> FeatureSet:
        if name not in self.groups:
            raise ValueError(
                f"unknown feature group {name!r}; choose from {sorted(self.groups)}"
            )
        return self.pick(self.groups[name], name)

    def pick(self, names: Sequence[str], group: str = "custom") -> FeatureSet:
        """Resolve and validate the named features and their dependencies, ignoring all others."""
        deps: dict[str, list[str]] = {}
        stack = list(reversed(names))
        while stack:
            name = stack.pop()
            if name not in deps:
                deps[name] = [
                    dep for dep in self._checked(name).inputs if dep in self.features
                ]
                stack.extend(deps[name])
        try:
            ordered = tuple(
                self.features[name] for name in TopologicalSorter(deps).static_order()
            )
        except CycleError as error:
            raise ValueError(
                f"features form a cycle: {' -> '.join(error.args[1])}"
            ) from None
        return FeatureSet(group, tuple(names), ordered)

    def _checked(self, name: str) -> Feature:
        if name not in self.features:
            raise ValueError(f"unknown feature {name!r}")
        feature = self.features[name]
        if not feature.derivation:
            if not feature.source_column:
                warnings.warn(
                    f"feature {name} has no source and no derivation, so it is null"
                )
        elif feature.derivation not in DERIVATIONS:
            raise ValueError(
                f"feature {name} has unknown derivation {feature.derivation!r}"
            )
        elif DERIVATIONS[feature.derivation][1] not in (None, len(feature.operands)):
            raise ValueError(f"feature {name} has the wrong number of operands")
        return feature
