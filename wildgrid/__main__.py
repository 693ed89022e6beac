"""Run the library's jobs from the command line."""

import argparse
import inspect
import json
from collections.abc import Sequence
from pathlib import Path

from wildgrid.functions import adapter
from wildgrid.jobs import all_jobs
from wildgrid.plans.inputs import Inputs
from wildgrid.plans.overlap import SpeciesAnalysis
from wildgrid.plans.scripts import run_sql_script
from wildgrid.session import build_session
from wildgrid.sources.workspace import Workspace


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wildgrid", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(action=_list_jobs)

    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=all_jobs(), metavar="job")
    run_parser.add_argument("data_dir", help="the folder of input tables")
    run_parser.add_argument(
        "options",
        nargs="*",
        type=_parse_option,
        metavar="name=value",
        help="further arguments of the job",
    )
    run_parser.add_argument(
        "--output",
        help="write the result as Parquet to this new folder, instead of showing its start",
    )
    run_parser.set_defaults(action=_run_job)

    sql_parser = subparsers.add_parser(
        "sql", help="run a SQL script with the spatial names, and show its last result"
    )
    sql_parser.add_argument("file", type=Path)
    sql_parser.add_argument("data_dir", help="the folder of input tables")
    sql_parser.add_argument("--database", help="where the script's tables go")
    sql_parser.set_defaults(action=_run_script)

    stage_parser = subparsers.add_parser(
        "stage", help="run one stage of a species' analysis, or resume it"
    )
    stage_parser.add_argument("stage", choices=(*SpeciesAnalysis.STAGES, "resume"))
    stage_parser.add_argument("data_dir", help="the folder of input tables")
    stage_parser.add_argument("id_no", type=int, help="the species")
    stage_parser.set_defaults(action=_run_stage)

    build_parser = subparsers.add_parser(
        "build-adapter", help="rebuild the JAR after changing its Java sources"
    )
    build_parser.set_defaults(action=lambda _: adapter.build_jar())

    arguments = parser.parse_args(argv)
    arguments.action(arguments)


def _parse_option(text: str) -> tuple[str, object]:
    """Parse a ``name=value`` option, decoding the value as JSON and falling back to a plain string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    result_df = all_jobs()[arguments.job](
        build_session(), arguments.data_dir, **dict(arguments.options)
    )
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show()


def _run_script(arguments: argparse.Namespace) -> None:
    script = arguments.file.read_text()
    name = f"script_{arguments.file.stem}"
    run_sql_script(
        build_session(), arguments.data_dir, script, name, arguments.database
    ).show()


def _run_stage(arguments: argparse.Namespace) -> None:
    spark = build_session()
    data_dir = arguments.data_dir
    analysis = SpeciesAnalysis(
        Inputs(spark, data_dir), Workspace.for_input(spark, data_dir), arguments.id_no
    )
    getattr(analysis, arguments.stage)()


if __name__ == "__main__":
    main()
