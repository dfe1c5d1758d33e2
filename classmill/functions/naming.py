"""Naming conventions for runs, builds, registered models and model URIs."""

from __future__ import annotations

from classmill.functions.sql import literal

DEFAULT_CONTEXT = "full"
LOCAL_BUILD = "local"


def build_label(build_id: str) -> str:
    """Return the build ID, or ``local`` if it is null or empty."""
    return f"IF({build_id} <> '', {build_id}, {literal(LOCAL_BUILD)})"


def run_name(release: str, context: str, build_id: str, started_at: str) -> str:
    """``v1.2.0_full_build_7``; without a build, ``v1.2.0_full_20250131_235959``."""
    timestamp = f"translate(left(string({started_at}), 19), ' -:', '_')"
    suffix = f"IF({build_id} <> '', concat('build_', {build_id}), {timestamp})"
    context = f"coalesce({context}, {literal(DEFAULT_CONTEXT)})"
    return f"concat('v', {release}, '_', {context}, '_', {suffix})"


def registered_model_name(experiment: str, namespace: str) -> str:
    """Derive a model name from an experiment path: ``/a/b/c`` becomes ``<namespace>.a_b_c``."""
    path = f"regexp_replace({experiment}, '^/', '')"
    return f"concat({literal(namespace + '.')}, translate({path}, '/', '_'))"


def run_uri(run_id: str) -> str:
    return f"concat('runs:/', {run_id}, '/model')"


def version_uri(model_name: str, version: str) -> str:
    return f"concat('models:/', {model_name}, '/', {version})"


def selector(version: str, alias: str) -> str:
    """Encode a version selector as a single join key: ``/7``, ``@staging`` or ``latest``."""
    return (
        f"CASE WHEN {version} <> '' THEN concat('/', {version}) "
        f"WHEN {alias} <> '' THEN concat('@', {alias}) ELSE 'latest' END"
    )


def selector_kind(key: str) -> str:
    return f"CASE left({key}, 1) WHEN '/' THEN 'version' WHEN '@' THEN 'alias' ELSE 'latest' END"
