"""SQL expressions for class labels, class names and per-class score arrays."""

from __future__ import annotations

from collections.abc import Sequence

from classmill.functions.sql import array_of, literal


def is_known_class(label: str, classes: Sequence[str]) -> str:
    return f"({label} >= 0 AND {label} < {len(classes)})"


def class_name(label: str, classes: Sequence[str]) -> str:
    """Map a numeric label to its class name, or null if the label is out of range."""
    return f"IF({is_known_class(label, classes)}, get({literal(tuple(classes))}, int({label})), NULL)"


def odds(margins: str, n_classes: int) -> str:
    """Compute ``exp(margin)`` per class, subtracting the maximum margin first to avoid overflow."""
    return array_of(
        f"exp({margins}[{k}] - array_max({margins}))" for k in range(n_classes)
    )


def normalise(weights: str, n_classes: int) -> str:
    """Divide the weights by their sum. Applied to :func:`odds`, this is the softmax."""
    total = " + ".join(f"{weights}[{k}]" for k in range(n_classes))
    return array_of(
        f"try_divide({weights}[{k}], nanvl({total}, NULL))" for k in range(n_classes)
    )


def argmax_class(probabilities: str) -> str:
    """Return the label with the highest probability, breaking ties by lowest label."""
    return f"(array_position({probabilities}, array_max({probabilities})) - 1)"
