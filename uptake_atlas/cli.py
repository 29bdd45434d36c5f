"""Build the datasets behind the project uptake dashboards, or run any single job."""

from __future__ import annotations

import argparse
import inspect
import tomllib
from collections.abc import Sequence
from numbers import Number
from pathlib import Path

from pyspark.errors import AnalysisException

from uptake_atlas.plans.boundaries.store import build_boundary_store
from uptake_atlas.plans.dashboards.generate import publish_dashboards
from uptake_atlas.plans.dashboards.settings import DashboardSettings
from uptake_atlas.registry import all_jobs
from uptake_atlas.session import build_session
from uptake_atlas.sinks.datasets import current_version, publish_table
from uptake_atlas.sinks.versions import find_obsolete_folders
from uptake_atlas.sources.folders import SkippedFilesError
from uptake_atlas.sources.raw_folder import Layout, RawFolder
from uptake_atlas.sources.tables import MissingColumnsError, TableFolder


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.command(options)
    except (
        argparse.ArgumentError,
        MissingColumnsError,
        SkippedFilesError,
        FileNotFoundError,
    ) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        parser.exit(
            1, f"{parser.prog}: {error.getMessageParameters()['path']} does not exist\n"
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="uptake_atlas", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    config_parser = argparse.ArgumentParser(add_help=False)
    config_parser.add_argument(
        "--config",
        type=Path,
        help="TOML file with [dashboards] settings and [files] names",
    )

    generate_parser = subparsers.add_parser(
        "generate",
        parents=[config_parser],
        help="publish everything behind the dashboards",
    )
    generate_parser.add_argument("data_dir", help="folder of input tables")
    generate_parser.add_argument("out_dir", help="folder to publish in")
    generate_parser.add_argument(
        "--raw",
        action="store_true",
        help="data_dir holds CSV and GeoJSON files instead of tables",
    )
    generate_parser.set_defaults(command=_generate)

    import_parser = subparsers.add_parser(
        "import",
        parents=[config_parser],
        help="turn CSV and GeoJSON files into input tables",
    )
    import_parser.add_argument("raw_dir", help="folder of CSV and GeoJSON files")
    import_parser.add_argument("data_dir", help="new folder for the tables")
    import_parser.set_defaults(command=_import)

    run_parser = subparsers.add_parser(
        "run", parents=[config_parser], help="run one job and publish its result"
    )
    run_parser.add_argument(
        "job", choices=all_jobs(), metavar="job", help="a name that 'jobs' lists"
    )
    run_parser.add_argument("data_dir", help="folder of input tables")
    run_parser.add_argument(
        "out_dir", help="folder for the job's stores, and for its result under results/"
    )
    run_parser.add_argument(
        "parameters",
        nargs="*",
        metavar="name=value",
        help="the job's own text or number parameters",
    )
    run_parser.set_defaults(command=_run)

    superseded_parser = subparsers.add_parser(
        "superseded", help="list the old version folders that are safe to remove"
    )
    superseded_parser.add_argument("out_dir", help="folder that jobs have published in")
    superseded_parser.set_defaults(command=_list_superseded)

    subparsers.add_parser("jobs", help="list the jobs and what they do").set_defaults(
        command=_list_jobs
    )
    return parser


def _generate(options: argparse.Namespace) -> None:
    spark = build_session()
    settings, layout = _load_config(options.config)
    inputs = (
        RawFolder(spark, options.data_dir, layout)
        if options.raw
        else TableFolder(spark, options.data_dir)
    )
    publish_dashboards(inputs, options.out_dir, settings).show(truncate=False)


def _import(options: argparse.Namespace) -> None:
    _, layout = _load_config(options.config)
    spark = build_session()
    RawFolder(spark, options.raw_dir, layout).write_tables(options.data_dir)
    build_boundary_store(spark, options.data_dir, out_dir=options.data_dir)


def _run(options: argparse.Namespace) -> None:
    spark = build_session()
    job = all_jobs()[options.job]
    settings, _ = _load_config(options.config)
    parameters = inspect.signature(job).parameters
    common_kwargs = {"out_dir": options.out_dir, "settings": settings}
    job_kwargs = {
        name: value for name, value in common_kwargs.items() if name in parameters
    }
    for name, _, raw_value in (
        assignment.partition("=") for assignment in options.parameters
    ):
        if name not in parameters or not isinstance(
            parameters[name].default, str | Number
        ):
            raise argparse.ArgumentError(
                None, f"{options.job} has no text or number parameter {name}"
            )
        param_type = type(parameters[name].default)
        if param_type is bool and raw_value not in ("true", "false"):
            raise argparse.ArgumentError(None, f"{name} must be true or false")
        job_kwargs[name] = (
            raw_value == "true" if param_type is bool else param_type(raw_value)
        )
    path = f"{options.out_dir}/results/{options.job}"
    publish_table(job(spark, options.data_dir, **job_kwargs), path)
    print(current_version(spark, path).path)


def _list_superseded(options: argparse.Namespace) -> None:
    for path in find_obsolete_folders(build_session(), options.out_dir):
        print(path)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _load_config(path: Path | None) -> tuple[DashboardSettings, Layout]:
    try:
        config = tomllib.loads(path.read_text(encoding="utf-8")) if path else {}
        return DashboardSettings(**config.get("dashboards", {})), Layout(
            **config.get("files", {})
        )
    except (TypeError, ValueError) as error:
        raise argparse.ArgumentError(None, f"{path}: {error}") from error
