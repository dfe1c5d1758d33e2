"""Project configuration for a classification problem, loaded from a TOML file."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, field
from importlib import resources

from classmill.functions.classes import is_known_class
from classmill.functions.numeric import all_finite
from classmill.functions.sql import quoted
from classmill.operators.features import Feature, FeatureCatalog


@dataclass(frozen=True)
class Thresholds:
    """Quality gate and promotion thresholds. All bounds are inclusive."""

    min_accuracy: float = 0.85
    min_macro_f1: float = 0.85
    max_inference_time_ms: float = 100.0
    staging_accuracy: float = 0.85
    production_accuracy: float = 0.90

    def accuracy_for(self, stage: str) -> float:
        return {
            "staging": self.staging_accuracy,
            "production": self.production_accuracy,
        }[stage]


@dataclass(frozen=True)
class Project:
    """A project's columns, classes, features and names. ``flora.toml`` documents each field."""

    experiment: str
    model_namespace: str
    key: str
    event_time: str
    label: str
    label_name: str
    measurements: tuple[str, ...]
    classes: tuple[str, ...]
    default_group: str
    catalog: FeatureCatalog
    thresholds: Thresholds = field(default_factory=Thresholds)

    @classmethod
    def from_toml(cls, text: str) -> Project:
        settings = tomllib.loads(text)
        features = [
            Feature(name, **fields) for name, fields in settings.pop("features").items()
        ]
        return cls(
            catalog=FeatureCatalog(features, settings.pop("groups")),
            thresholds=Thresholds(**settings.pop("thresholds", {})),
            measurements=tuple(settings.pop("measurements")),
            classes=tuple(settings.pop("classes")),
            **settings,
        )

    @property
    def model_name(self) -> str:
        """The name under which the experiment's models are registered."""
        return f"{self.model_namespace}.{self.experiment.removeprefix('/').replace('/', '_')}"

    @property
    def is_complete(self) -> str:
        """SQL predicate for rows that can be scored: every measurement is non-null and finite."""
        return all_finite(map(quoted, self.measurements))

    @property
    def is_usable(self) -> str:
        """SQL predicate for trainable rows: the row is complete and has a known label."""
        return f"({self.is_complete} AND {is_known_class(quoted(self.label), self.classes)})"


FLORA = Project.from_toml(
    resources.files("classmill").joinpath("flora.toml").read_text("utf-8")
)
