"""The command line: `python -m starmart --help`."""

import argparse
import inspect
import json
from collections.abc import Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from starmart.errors import BackupError, StarmartError
from starmart.loading.extract import extract_database
from starmart.model.definition import Model
from starmart.model.dictionary import data_dictionary
from starmart.model.evaluation import evaluate
from starmart.plans.catalog import discover_jobs
from starmart.plans.common import open_database
from starmart.retail.models import build_source_model, build_warehouse_model
from starmart.session import create_session
from starmart.sources.backup import Backup, BackupTarget
from starmart.sources.jdbc import JdbcSource
from starmart.sources.storage import Storage
from starmart.sources.warehouse import Warehouse

MAX_DISPLAY_ROWS = 300
SOURCE_HELP = "the folder of a source or a warehouse"


def main(argv: Sequence[str] | None = None) -> None:
    """Carry out one command. A refusal ends the process with its message and status 1."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in sorted(discover_jobs().items()):
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        return
    spark = create_session(f"starmart {args.command}")
    try:
        if args.output and "source" in args:
            Storage(spark).require_apart(args.output, args.source)
        result = args.carry_out(spark, args)
    except (StarmartError, AnalysisException) as refusal:
        parser.exit(1, f"starmart: {str(refusal).splitlines()[0]}\n")
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starmart", description="A warehouse toolkit on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made jobs.")

    def command(carry_out) -> argparse.ArgumentParser:
        name = carry_out.__name__.lstrip("_")
        summary = carry_out.__doc__
        added = commands.add_parser(name, help=summary, description=summary)
        added.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )
        added.set_defaults(carry_out=carry_out)
        return added

    run = command(_run)
    run.add_argument("job", choices=sorted(discover_jobs()), metavar="job")
    run.add_argument("source", help=SOURCE_HELP)
    run.add_argument("arguments", nargs="*", type=_keyword, metavar="name=value")
    command(_model).add_argument("source", help=SOURCE_HELP)
    query = command(_query)
    query.add_argument("source", help=SOURCE_HELP)
    query.add_argument("measures", nargs="+")
    query.add_argument("--by", nargs="+", default=[], metavar="table.column")
    backup = command(_backup)
    backup.add_argument("source", help=SOURCE_HELP)
    backup.add_argument("target")
    backup.add_argument("--name", required=True)
    backup.add_argument(
        "--overwrite", action="store_true", help="replace the target's backup"
    )
    command(_verify).add_argument("source", metavar="backup")
    restore = command(_restore)
    restore.add_argument("source", metavar="backup")
    restore.add_argument("location", help="a folder for the restored database")
    extract = command(_extract)
    extract.add_argument("url", help="a JDBC URL")
    extract.add_argument("schema")
    extract.add_argument("location", help="a folder for the extracted database")
    extract.add_argument(
        "--properties", type=Path, help="a JSON file with user, password, ..."
    )
    return parser


def _keyword(text: str) -> tuple[str, object]:
    """A job argument, whose value is JSON where it can be and text otherwise."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made job."""
    job = discover_jobs()[args.job]
    arguments = dict(args.arguments)
    accepted = list(inspect.signature(job).parameters)[2:]
    if not set(arguments) <= set(accepted):
        raise StarmartError(
            f"{args.job} takes these arguments: {', '.join(accepted) or 'none'}"
        )
    return job(spark, args.source, **arguments)


def _model(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the measures, relationships and columns of the retail model."""
    return data_dictionary(spark, _load_model(spark, args.source))


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Evaluate measures of the retail model."""
    return evaluate(_load_model(spark, args.source), args.measures, args.by)


def _load_model(spark: SparkSession, location: str) -> Model:
    """The model on the star of a loaded warehouse, or else the one straight on a source."""
    database = open_database(spark, location)
    return (
        build_warehouse_model(database)
        if "fact_sales" in database
        else build_source_model(database)
    )


def _backup(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Take a full, named backup of all tables of a database."""
    target = BackupTarget(spark, args.target)
    backup = target.write(
        open_database(spark, args.source), args.name, overwrite=args.overwrite
    )
    for folder in target.superseded_folders():
        print(f"no longer part of the backup: {folder}")
    return backup.manifest()


def _verify(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Check a backup against its manifest, and fail if any table is damaged."""
    findings = Backup(spark, args.source).verify()
    if faults := findings.where("verdict <> 'ok'").collect():
        raise BackupError(
            ", ".join(f"{row.table_name}: {row.verdict}" for row in faults)
        )
    return findings


def _restore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild a database from a backup."""
    backup = Backup(spark, args.source)
    backup.restore(args.location)
    return backup.manifest()


def _extract(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy a relational database into a folder that jobs can take as their source."""
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    source = JdbcSource(spark, args.url, args.schema, properties)
    return extract_database(source, Warehouse.create(source, args.location))
