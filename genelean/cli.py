"""Load, check and analyse gene dependency screens on Apache Spark."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from genelean import plans
from genelean.analysis.search import database_candidates, gene_search
from genelean.functions.scores import format_report_line
from genelean.jobs import build, exports, refresh
from genelean.jobs.conversion import CopyMismatchError, convert_tables
from genelean.session import build_session
from genelean.sources.database import (
    Database,
    DatabaseConnectionError,
    TableExistsError,
)
from genelean.sources.deliveries import Deliveries
from genelean.sources.stored import Warehouse
from genelean.sources.tables import TableLocation, load, read_table


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    options = _build_parser().parse_args(argv)
    try:
        options.command(options)
    except (
        CopyMismatchError,
        DatabaseConnectionError,
        FileNotFoundError,
        TableExistsError,
        ValueError,
    ) as error:
        print(f"genelean: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="genelean", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name, handler):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    build_cmd = add_command("build", _build)
    refresh_cmd = add_command("refresh", _refresh)
    export_cmd = add_command("export", _export)
    for subparser in (build_cmd, refresh_cmd, export_cmd):
        subparser.add_argument(
            "--matrix", nargs="+", required=True, help="wide CSV files of scores"
        )
        subparser.add_argument(
            "--warehouse", required=True, help="the folder of the stored tables"
        )
    for subparser in (build_cmd, refresh_cmd):
        subparser.add_argument(
            "--metadata", required=True, help="the CSV file of model metadata"
        )
        subparser.add_argument(
            "--format", default="parquet", help="the format of the stored tables"
        )
    export_cmd.add_argument(
        "--table", default=build.EFFECTS, help="the database table to create"
    )
    export_cmd.add_argument(
        "--whole-headers",
        action="store_true",
        help="keep the headers unparsed, and leave an existing table as it is",
    )

    convert_cmd = add_command("convert", _convert)
    convert_cmd.add_argument("source", help="the path of the table")
    convert_cmd.add_argument("copy", help="the path of its copy")
    convert_cmd.add_argument(
        "--format", default="parquet", help="the format of plain source files"
    )
    convert_cmd.add_argument("--to", required=True, help="the format of the copy")

    search_cmd = add_command("search", _search)
    search_cmd.add_argument("gene")
    source_group = search_cmd.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help="the folder that holds the long table")
    source_group.add_argument("--path", help="a long table by its own path")
    source_group.add_argument("--table", help="the long table in the database")
    search_cmd.add_argument(
        "--version", type=int, help="an earlier version of the table at --path"
    )
    search_cmd.add_argument(
        "--ignore-case", action="store_true", help="find mixed-case symbols too"
    )

    add_command("list", _list)
    run_cmd = add_command("run", _run)
    run_cmd.add_argument("plan", choices=plans.get_available_plans(), metavar="PLAN")
    run_cmd.add_argument("--data", required=True, help="the folder of the input tables")
    run_cmd.add_argument(
        "--warehouse", help="where a plan that stores tables keeps them"
    )
    run_cmd.add_argument(
        "--path", help="the long table by its own path, for a plan that takes one"
    )
    run_cmd.add_argument("--metadata-path", help="likewise, the metadata table")
    for subparser in (search_cmd, run_cmd):
        subparser.add_argument(
            "--format", default="parquet", help="the format of plain files at --path"
        )
    run_cmd.add_argument("--save", help="write the result to this new Parquet folder")
    run_cmd.add_argument(
        "--rows", type=int, default=20, help="how many rows to print otherwise"
    )
    return parser


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(dict(setting.partition("=")[::2] for setting in options.conf))


def _build(options: argparse.Namespace) -> None:
    """Build the metadata, long and enriched tables from CSV files."""
    spark = _create_session(options)
    metadata = Deliveries.from_csv(spark, options.metadata, "metadata")
    matrices = Deliveries.from_csv(spark, options.matrix, "matrix")
    warehouse = Warehouse(spark, options.warehouse, options.format)
    for report in build.build_all(matrices, metadata, warehouse):
        print(f"{report.path}: version {report.version}, {report.rows:,} rows")
    rejected_table = warehouse.table(build.REJECTED_LINES)
    print(f"{rejected_table.path}: {rejected_table.latest().rows:,} lines set aside")


def _refresh(options: argparse.Namespace) -> None:
    """Reload the files whose modification time has changed since they were loaded."""
    warehouse = Warehouse(_create_session(options), options.warehouse, options.format)
    print(
        f"{len(refresh.poll_files(options.matrix, options.metadata, warehouse))} files reloaded"
    )


def _convert(options: argparse.Namespace) -> None:
    """Copy a table to another path and file format, and verify the copy."""
    conversion = TableLocation(options.source, options.format), TableLocation(
        options.copy, options.to
    )
    (report,) = convert_tables(_create_session(options), [conversion])
    print(f"{report.path}: version {report.version}, {report.rows:,} rows")


def _export(options: argparse.Namespace) -> None:
    """Load the non-empty cells of CSV matrices into a relational database."""
    spark = _create_session(options)
    database = Database.from_settings(spark)
    export = exports.export_unparsed if options.whole_headers else exports.export_parsed
    matrices = Deliveries.from_csv(spark, options.matrix, "matrix")
    row_count = export(
        matrices, database, Warehouse(spark, options.warehouse), options.table
    )
    print(
        f"{options.table}: "
        + ("left as it is" if row_count is None else f"{row_count:,} rows")
    )


def _search(options: argparse.Namespace) -> None:
    """Print the ten models that depend most on a gene."""
    spark = _create_session(options)
    if options.table:
        database = Database.from_settings(spark)
        effects = database_candidates(
            database, options.table, options.gene, options.ignore_case
        )
    elif options.data:
        effects = load(spark, options.data, build.EFFECTS)
    else:
        effects = read_table(spark, options.path, options.version, options.format)
    hits = gene_search(effects, options.gene, ignore_case=options.ignore_case)
    lines = hits.select(
        "rank_no", format_report_line("model_id", "entrez_id", "dependency_score")
    )
    report = "\n".join(line for _, line in sorted(lines.collect()))
    print(report or f"No scores for {options.gene!r}")


def _list(_: argparse.Namespace) -> None:
    """List the built-in plans."""
    descriptions = {
        name: plan.__doc__.splitlines()[0]
        for name, plan in plans.get_available_plans().items()
    }
    sys.stdout.write(
        "".join(f"{name:32} {descriptions[name]}\n" for name in sorted(descriptions))
    )


def _run(options: argparse.Namespace) -> None:
    """Run a built-in plan on a directory of tables."""
    plan = plans.get_available_plans()[options.plan]
    plan_params = inspect.signature(plan).parameters
    if options.path and "table_path" not in plan_params:
        raise ValueError(
            f"{options.plan} reads its tables from --data, and takes no --path"
        )
    if options.metadata_path and "metadata_path" not in plan_params:
        raise ValueError(f"{options.plan} takes no --metadata-path")
    cli_kwargs = {
        "output_dir": options.warehouse,
        "table_path": options.path,
        "metadata_path": options.metadata_path,
        "file_format": options.format,
    }
    plan_kwargs = {
        name: value for name, value in cli_kwargs.items() if name in plan_params
    }
    result = plan(_create_session(options), options.data, **plan_kwargs)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows, truncate=False)
