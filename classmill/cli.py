"""The jobs as commands. Exit status 1 means a check did not pass, and 2 a refused request."""

from __future__ import annotations

import argparse
import importlib
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from classmill.functions.naming import DEFAULT_CONTEXT
from classmill.models.training import LEARNERS, Recipe, TrainingSet
from classmill.operators import registry
from classmill.operators.scaling import SCALING_METHODS
from classmill.operators.splits import SplitRule
from classmill.plans import inference, promotion, training, validation
from classmill.plans.release import Release
from classmill.project import FLORA, Project
from classmill.session import build_session
from classmill.sources.catalog import CatalogTable
from classmill.sources.files import read_file, write_file
from classmill.sources.storage import make_scratch_path
from classmill.streaming.endpoint import Endpoint
from classmill.streaming.jobs import Inbox
from classmill.tracking.model_store import PinnedModel
from classmill.tracking.run_log import RunInfo
from classmill.tracking.workspace import Workspace

logger = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("classmill").setLevel(logging.INFO)
    spark = spark or build_session()
    project = (
        Project.from_toml(args.project.read_text("utf-8")) if args.project else FLORA
    )
    folder = args.workspace or make_scratch_path(spark, "workspace")
    try:
        return 0 if args.run(args, Workspace(spark, folder, project)) else 1
    except (ValueError, FileExistsError) as refusal:
        logger.error("%s", refusal)
        return 2


def train(args: argparse.Namespace, workspace: Workspace) -> bool:
    """Train and record a model; gate, register and optionally stage it."""
    outcome = training.train_and_register(
        _load_training_set(args, workspace, args.folds),
        workspace,
        _build_run_info(args, workspace.project),
        _build_model_spec(args),
        validate=args.validate,
        register=args.register,
        stage=args.stage,
    )
    print(json.dumps(asdict(outcome), indent=2))
    return outcome.status == "success"


def validate(args: argparse.Namespace, workspace: Workspace) -> bool:
    """Gate a saved model, or a freshly trained small one, on the rebuilt holdout."""
    data = _load_training_set(args, workspace)
    if args.fresh:
        path = make_scratch_path(workspace.spark, "model")
        classifier = training.train_and_save(data, validation.QUICK_FOREST, path)
    else:
        classifier = _resolve_model(args, workspace).classifier
    verdict = validation.validate(classifier, data.assignment.test, workspace.project)
    print(json.dumps(asdict(verdict), indent=2))
    return verdict.passed


def score(args: argparse.Namespace, workspace: Workspace) -> bool:
    """Score Parquet or CSV files with a saved model."""
    model = _resolve_model(args, workspace)
    if model.classifier is None:
        logger.error("%s has no loadable version for this request", model.name)
        return False
    inference.score_file(
        workspace.spark,
        model,
        args.input,
        args.output,
        csv_schema=args.csv_schema,
        multiline=args.multiline,
        stamp=args.stamp,
    )
    return True


def promote(args: argparse.Namespace, workspace: Workspace) -> bool:
    """Move the staging or production alias to a version that is accurate enough."""
    name = None if args.all_models else _resolve_model_name(args, workspace)
    report = promotion.promote(
        workspace.registry,
        workspace.runs.metrics(),
        args.stage,
        workspace.project.thresholds,
        model_name=name,
        version=args.version,
        approved_by=args.approved_by,
        build_id=args.build_id,
    )
    _show(report)
    return (
        args.all_models
        or not report.filter("outcome IN ('promoted', 'unchanged')").isEmpty()
    )


def archive(args: argparse.Namespace, workspace: Workspace) -> bool:
    """Archive one version, or those that production has moved past and that hold no alias."""
    name = _resolve_model_name(args, workspace)
    if args.version is not None:
        workspace.registry.archive(name, args.version)
    else:
        only = None if args.all_superseded else name
        _show(promotion.archive_superseded(workspace.registry, only))
    return True


def versions(args: argparse.Namespace, workspace: Workspace) -> bool:
    """Describe a model's newest versions."""
    details = registry.get_version_details(
        workspace.registry.events(_resolve_model_name(args, workspace))
    )
    _show(details.orderBy("model_version", ascending=False), args.count)
    return True


def serve(args: argparse.Namespace, workspace: Workspace) -> bool:
    """Deploy a version to an environment and score the files that arrive in a folder."""
    endpoint = Endpoint(workspace.endpoints_folder, args.environment, workspace.models)
    if not endpoint.deploy(
        workspace.registry.events(), args.version, loadable_only=True
    ):
        logger.error("there is no loadable version to deploy to %s", args.environment)
        return False
    endpoint.start(
        _create_inbox(args, workspace).stream(), args.every
    ).awaitTermination()
    return True


def release(args: argparse.Namespace, workspace: Workspace) -> bool:
    """Take a build from training to production, or go on with one that has stopped."""
    report = Release(
        _load_training_set(args, workspace, args.folds),
        _create_inbox(args, workspace),
        workspace,
        _build_run_info(args, workspace.project),
        _build_model_spec(args),
        args.approved_by,
    ).run()
    _show(report)
    return report.filter("status <> 'done'").isEmpty()


def query(args: argparse.Namespace, workspace: Workspace) -> bool:
    """Run one of the bundled project's queries on a folder of its tables."""
    module, function = args.name.split(".")
    job = getattr(importlib.import_module(f"classmill.queries.{module}"), function)
    result = job(workspace.spark, args.data_dir)
    if args.output:
        write_file(result, args.output)
    else:
        _show(result)
    return True


def _load_training_set(
    args: argparse.Namespace, workspace: Workspace, folds: int = 0
) -> TrainingSet:
    rule = SplitRule(
        args.test_size, folds=folds, seed=args.seed, stratify=args.stratify
    )
    spark = workspace.spark
    project = workspace.project
    if args.table:
        table = CatalogTable(*args.table.split("."))
        return TrainingSet.from_catalog(spark, table, project, args.snapshot, rule)
    if args.snapshot is not None:
        raise ValueError("--snapshot needs --table")
    origin = {"source": args.data, "snapshot_version": None}
    return TrainingSet(read_file(spark, args.data), project, rule, origin)


def _build_run_info(args: argparse.Namespace, project: Project) -> RunInfo:
    experiment = args.experiment or project.experiment
    identity = (args.release, args.context, args.build_id, args.git_sha)
    return RunInfo(experiment, *identity, tags=dict(args.tag))


def _build_model_spec(args: argparse.Namespace) -> Recipe:
    return Recipe(
        args.model_type, args.feature_group, args.scaling, args.hyperparameters
    )


def _resolve_model_name(args: argparse.Namespace, workspace: Workspace) -> str:
    return args.model_name or workspace.project.model_name


def _resolve_model(args: argparse.Namespace, workspace: Workspace) -> PinnedModel:
    if args.run_id:
        return workspace.models.of_run(args.run_id)
    name = _resolve_model_name(args, workspace)
    return workspace.models.resolve(
        workspace.registry.events(), name, args.version, args.alias
    )


def _create_inbox(args: argparse.Namespace, workspace: Workspace) -> Inbox:
    schema = args.inbox_schema or workspace.spark.read.parquet(args.inbox).schema
    return Inbox(workspace.spark, args.inbox, schema)


def _show(rows: DataFrame, count: int = MAX_DISPLAY_ROWS) -> None:
    rows.show(count, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="classmill", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run, *option_sets) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run, workspace=None, project=None)
        for add_options in option_sets:
            add_options(sub)
        return sub

    sub = command(train, _workspace_options, _data_options, _training_options)
    _add_boolean_flag(sub, "--validate", True, "gate the model before registering it")
    _add_boolean_flag(sub, "--register", True, "register the model as a new version")
    _add_boolean_flag(
        sub, "--stage", False, "move the staging alias to the new version"
    )

    sub = command(
        validate, _workspace_options, _data_options, _name_option, _model_options
    )
    sub.add_argument(
        "--fresh", action="store_true", help="train a small forest to validate"
    )

    sub = command(score, _workspace_options, _name_option, _model_options)
    sub.add_argument(
        "input", help="a path ending in .parquet is Parquet, any other CSV"
    )
    sub.add_argument("output", help="likewise; earlier output is replaced")
    sub.add_argument("--csv-schema", help="column types as DDL; inferred if left out")
    sub.add_argument(
        "--multiline", action="store_true", help="CSV fields may hold line breaks"
    )
    _add_boolean_flag(
        sub, "--stamp", True, "add the time and the model's identity to each row"
    )

    sub = command(promote, _workspace_options, _name_option)
    sub.add_argument("stage", choices=registry.STAGES)
    sub.add_argument("--all-models", action="store_true")
    sub.add_argument(
        "--version", type=int, help="by default the holder of the preceding alias"
    )
    sub.add_argument("--approved-by", help="required for production")
    sub.add_argument("--build-id")

    sub = command(archive, _workspace_options, _name_option)
    which = sub.add_mutually_exclusive_group(required=True)
    which.add_argument("version", type=int, nargs="?")
    which.add_argument(
        "--superseded", action="store_true", help="those of the one model"
    )
    which.add_argument(
        "--all-superseded", action="store_true", help="those of all models"
    )

    sub = command(versions, _workspace_options, _name_option)
    sub.add_argument("--count", type=int, default=10)

    sub = command(serve, _workspace_options, _inbox_options)
    sub.add_argument("environment", choices=registry.STAGES)
    sub.add_argument(
        "--version", type=int, help="by default the holder of the environment's alias"
    )
    sub.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )

    sub = command(
        release, _workspace_options, _data_options, _training_options, _inbox_options
    )
    sub.add_argument(
        "--approved-by", help="without it, the release waits after validation"
    )

    sub = command(query)
    sub.add_argument("name", help="module and function, such as registry.model_aliases")
    sub.add_argument("data_dir")
    sub.add_argument(
        "--output", help="write the whole result here instead of showing its start"
    )
    return parser


def _add_boolean_flag(
    parser: argparse.ArgumentParser, flag: str, default: bool, text: str
) -> None:
    parser.add_argument(
        flag, action=argparse.BooleanOptionalAction, default=default, help=text
    )


def _workspace_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--workspace", required=True, help="folder of runs, models and registry"
    )
    parser.add_argument(
        "--project", type=Path, help="TOML file; by default the bundled project"
    )


def _name_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--model-name", help="by default the project's model")


def _model_options(parser: argparse.ArgumentParser) -> None:
    choice = parser.add_mutually_exclusive_group()
    choice.add_argument("--version", type=int, help="by default the newest")
    choice.add_argument("--alias", choices=registry.ALIASES)
    choice.add_argument("--run-id")


def _data_options(parser: argparse.ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help="labelled Parquet or CSV files")
    source.add_argument("--table", help="labelled table as catalog.schema.table")
    parser.add_argument(
        "--snapshot", type=int, help="read the table as of this version"
    )
    parser.add_argument("--test-size", type=float, default=SplitRule.test_size)
    parser.add_argument("--seed", type=int, default=SplitRule.seed)
    _add_boolean_flag(
        parser, "--stratify", True, "keep class proportions in the holdout"
    )


def _training_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--release", required=True, help="such as 1.2.0")
    parser.add_argument(
        "--context", choices=("full", "incremental"), default=DEFAULT_CONTEXT
    )
    parser.add_argument("--experiment", help="by default the project's")
    parser.add_argument(
        "--build-id", help="a job that is restarted with the same id resumes"
    )
    parser.add_argument("--git-sha")
    parser.add_argument(
        "--tag",
        type=lambda text: text.split("=", 1),
        action="append",
        default=[],
        metavar="K=V",
    )
    parser.add_argument("--model-type", choices=LEARNERS, default=Recipe.model_type)
    parser.add_argument("--feature-group", help="by default the project's")
    parser.add_argument(
        "--scaling", choices=SCALING_METHODS, default=Recipe.scaling_method
    )
    parser.add_argument(
        "--hyperparameters", type=json.loads, default={}, metavar="JSON"
    )
    parser.add_argument(
        "--folds", type=int, default=5, help="0 turns cross-validation off"
    )


def _inbox_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--inbox", required=True, help="folder in which Parquet files arrive"
    )
    parser.add_argument(
        "--inbox-schema", help="as DDL; by default that of the files already there"
    )
