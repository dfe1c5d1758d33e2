"""Derive the state of a model registry from its event log, for all models at once.

Each model's events are deduplicated on ``seq`` and ordered by ``(event_time, seq)`` to handle
late-arriving events. A model's n-th ``register`` event creates version n and points the ``dev``
alias at it. ``staging``, ``production``, ``archive`` and ``tag`` events take effect only if their
target version already exists; ``production`` also needs an approver. Archiving does not change
aliases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from classmill.functions.naming import selector, version_uri
from classmill.functions.sql import array_of, literal
from classmill.functions.times import epoch_millis
from classmill.operators.ancestry import find_roots
from classmill.operators.grouping import aggregate, latest, top_k
from classmill.operators.ordered import (
    next_value,
    previous_value,
    running_count,
    with_window_columns,
)
from classmill.sources.storage import materialize

STAGES = ("staging", "production")
ALIASES = ("dev", *STAGES)

EVENT_ORDER = ["event_time", "seq"]
VERSION_KEY = ["model_name", "model_version"]

_IS_PROMOTION = "event_kind IN ('staging', 'production')"


def validate_stage(stage: str) -> None:
    if stage not in STAGES:
        raise ValueError(f"unknown stage {stage!r}; choose from {list(STAGES)}")


def classify_events(events: DataFrame) -> DataFrame:
    """Deduplicate events and add each event's ``model_version`` and ``outcome``."""
    known_events_df = events.filter(
        "event_kind IN ('register', 'staging', 'production', 'archive', 'tag')"
    )
    with_counts_df = with_window_columns(
        known_events_df.dropDuplicates(["model_name", "seq"]),
        ["model_name"],
        EVENT_ORDER,
        versions_so_far=running_count("event_kind = 'register'"),
    )
    return with_counts_df.selectExpr(
        "* EXCEPT (versions_so_far)",
        "IF(event_kind = 'register', versions_so_far, target_version) AS model_version",
        """CASE WHEN (model_version >= 1 AND model_version <= versions_so_far) IS NOT TRUE
                THEN 'unknown_version'
                WHEN event_kind = 'production' AND coalesce(approved_by, '') = ''
                THEN 'missing_approver'
                ELSE 'accepted' END AS outcome""",
    )


def effective_events(events: DataFrame) -> DataFrame:
    return classify_events(events).filter("outcome = 'accepted'")


def versions(events: DataFrame) -> DataFrame:
    """Return one row per version with its registration details, archive time and last update time.

    The structs ``dev``, ``staging`` and ``production`` hold the latest event, if any, that assigned
    that alias to the version. They sort in event order, so the maximum marks the current target.
    """
    return _aggregate_versions(effective_events(events))


def _aggregate_versions(accepted_df: DataFrame) -> DataFrame:
    register_filter = "FILTER (WHERE event_kind = 'register')"
    latest_event_sql = "max(struct(event_time, seq, approved_by))"
    return aggregate(
        accepted_df,
        VERSION_KEY,
        f"max(event_time) {register_filter} AS created_at",
        *(
            f"max({c}) {register_filter} AS {c}"
            for c in ("seq", "run_id", "source_uri", "description")
        ),
        "max(event_time) FILTER (WHERE event_kind = 'archive') AS archived_at",
        "max(event_time) AS updated_at",
        f"{latest_event_sql} {register_filter} AS dev",
        *(
            f"{latest_event_sql} FILTER (WHERE event_kind = '{stage}') AS {stage}"
            for stage in STAGES
        ),
    )


def get_latest_versions(events: DataFrame, limit: int = 10) -> DataFrame:
    return top_k(
        versions(events), ["model_name"], "model_version DESC", limit, "recency_rank"
    )


def get_alias_targets(events: DataFrame) -> DataFrame:
    """Return one row per registered model, with a struct per alias describing its target version."""
    target_exprs = (
        f"""max_by(struct(model_version, run_id, archived_at, {alias}.event_time AS moved_at,
                          {alias}.approved_by AS approved_by), {alias}) AS {alias}"""
        for alias in ALIASES
    )
    return aggregate(versions(events), ["model_name"], *target_exprs)


def get_versions_by_alias(events: DataFrame, alias: str) -> DataFrame:
    """Return the version that ``alias`` points to, for each model where it is assigned."""
    assigned_df = get_alias_targets(events).filter(f"{alias} IS NOT NULL")
    return assigned_df.selectExpr("model_name", f"{alias}.*")


def aliases(events: DataFrame) -> DataFrame:
    """Return one row per model and assigned alias."""
    targets_df = get_alias_targets(events).unpivot(
        "model_name", list(ALIASES), "model_alias", "holder"
    )
    return targets_df.filter("holder IS NOT NULL").selectExpr(
        "model_name", "model_alias", "holder.*"
    )


def get_version_selectors(events: DataFrame) -> DataFrame:
    """Return one row per model and valid ``selector``, with the version it resolves to."""
    selector_events = [
        (selector("string(model_version)", "''"), "dev"),
        (selector("''", "''"), "dev"),
        *((selector("''", literal(alias)), alias) for alias in ALIASES),
    ]
    selectors_sql = array_of(
        f"struct({key} AS selector, {event_col} AS move)"
        for key, event_col in selector_events
    )
    version_cols = [*VERSION_KEY, "run_id", "archived_at"]
    candidates_df = versions(events).selectExpr(
        *version_cols, f"inline({selectors_sql})"
    )
    resolved_df = latest(
        candidates_df.filter("move IS NOT NULL"), ["model_name", "selector"], ["move"]
    )
    return resolved_df.drop("move")


def get_archive_status(events: DataFrame) -> DataFrame:
    """Return each version's archive status and time, and whether an alias still points to it."""
    return aggregate(
        get_version_selectors(events),
        VERSION_KEY,
        "max(archived_at) IS NOT NULL AS archived",
        "max(archived_at) AS archived_at",
        "bool_or(startswith(selector, '@')) AS holds_alias",
    )


def promotions(events: DataFrame) -> DataFrame:
    """Return all promotion attempts with their ``outcome``, the version's run and ``was_staged``."""
    enriched_df = with_window_columns(
        classify_events(events),
        VERSION_KEY,
        EVENT_ORDER,
        stagings=running_count("event_kind = 'staging' AND outcome = 'accepted'"),
        version_run_id=previous_value("IF(event_kind = 'register', run_id, NULL)"),
    )
    validation_tags_sql = "filter(tags, t -> t.tag_key = 'passed')"
    return enriched_df.filter(_IS_PROMOTION).selectExpr(
        "seq",
        "model_name",
        "event_kind AS stage",
        "target_version",
        "event_time",
        "approved_by",
        "outcome",
        "IF(event_kind = 'production' AND outcome = 'accepted', stagings > 0, NULL) AS was_staged",
        f"try_element_at({validation_tags_sql}, -1).tag_value AS validation_passed",
        "version_run_id AS run_id",
    )


def get_alias_periods(events: DataFrame) -> DataFrame:
    """Return each alias assignment's validity period, ignoring reassignments to the current target."""
    alias_key = ["model_name", "model_alias"]
    assignments_df = (
        effective_events(events)
        .filter(f"event_kind = 'register' OR {_IS_PROMOTION}")
        .selectExpr(
            *VERSION_KEY,
            *EVENT_ORDER,
            "IF(event_kind = 'register', 'dev', event_kind) AS model_alias",
        )
    )
    assignments_df = with_window_columns(
        assignments_df, alias_key, EVENT_ORDER, earlier=previous_value("model_version")
    )
    changes_df = assignments_df.filter("NOT (earlier <=> model_version)")
    return with_window_columns(
        changes_df, alias_key, EVENT_ORDER, valid_to=next_value("event_time")
    ).selectExpr(
        "seq",
        *alias_key,
        "model_version",
        "event_time AS valid_from",
        "valid_to",
        "(model_version < earlier) IS TRUE AS is_rollback",
    )


def get_version_tags(events: DataFrame) -> DataFrame:
    """Return the latest value of each version tag, including tags set by promotion and archiving."""
    return _get_latest_tags(effective_events(events))


def _get_latest_tags(accepted_df: DataFrame) -> DataFrame:
    def tag_sql(key: str, value: str) -> str:
        return f"struct({key} AS tag_key, {value} AS tag_value)"

    event_millis = f"string({epoch_millis('event_time')})"
    staging_tag = tag_sql(
        "concat('staging_', t.tag_key)", "coalesce(t.tag_value, 'None')"
    )
    entries_sql = f"""CASE event_kind
        WHEN 'staging' THEN concat(coalesce(transform(tags, t -> {staging_tag}), array()),
                                   array({tag_sql("'promoted_to_staging_at'", event_millis)}))
        WHEN 'production' THEN array({tag_sql("'approved_by'", "approved_by")},
                                     {tag_sql("'promoted_to_production_at'", event_millis)})
        WHEN 'archive' THEN array({tag_sql("'archived'", "'true'")}, {tag_sql("'archived_at'", event_millis)})
        ELSE tags END"""
    tag_updates_df = (
        accepted_df.selectExpr(
            *VERSION_KEY, *EVENT_ORDER, f"posexplode({entries_sql}) AS (place, tag)"
        )
        .selectExpr("* EXCEPT (tag)", "tag.*")
        .filter("tag_key IS NOT NULL AND tag_value IS NOT NULL")
    )
    latest_tags_df = latest(
        tag_updates_df, [*VERSION_KEY, "tag_key"], [*EVENT_ORDER, "place"]
    )
    return latest_tags_df.selectExpr(*VERSION_KEY, "tag_key", "tag_value")


def get_version_details(events: DataFrame) -> DataFrame:
    """Return version details, with tags as ``key=value;...`` and times in epoch milliseconds."""
    entries_sql = "sort_array(collect_list(struct(tag_key, tag_value))) AS entries"
    accepted_df = materialize(effective_events(events), "effective-events")
    tags_df = aggregate(_get_latest_tags(accepted_df), VERSION_KEY, entries_sql)
    return (
        _aggregate_versions(accepted_df)
        .join(tags_df, VERSION_KEY, "left")
        .selectExpr(
            *VERSION_KEY,
            "nullif(description, '') AS description",
            "source_uri",
            "run_id",
            "concat_ws(';', transform(entries, t -> concat(t.tag_key, '=', t.tag_value))) AS tags",
            f"{epoch_millis('created_at')} AS creation_timestamp",
            f"{epoch_millis('updated_at')} AS last_updated_timestamp",
        )
    )


def trace_version_origins(events: DataFrame) -> DataFrame:
    """Trace the lineage of versions registered as copies back to their root version."""
    uri_sql = version_uri(*VERSION_KEY)
    edges_df = versions(events).selectExpr(f"{uri_sql} AS node", "source_uri AS parent")

    def extract_uri_part(uri: str, group_index: int) -> str:
        return f"regexp_extract({uri}, '(?s)^models:/(.*)/([0-9]+)$', {group_index})"

    return find_roots(edges_df).selectExpr(
        f"{extract_uri_part('node', 1)} AS model_name",
        f"bigint({extract_uri_part('node', 2)}) AS model_version",
        f"{extract_uri_part('root', 1)} AS origin_model",
        f"bigint({extract_uri_part('root', 2)}) AS origin_version",
        "depth AS hops",
    )
