"""Build, load and inspect a song-play warehouse."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starflow.operators.constraints import ConstraintError
from starflow.plans import erasure, etl, incremental, inspection
from starflow.quality.deliveries import rejected_records
from starflow.registry import all_jobs
from starflow.sources.archive import archive_song_files
from starflow.sources.delivery import Delivery, read_json_paths
from starflow.sources.files import list_source_files, read_files
from starflow.storage import upkeep
from starflow.storage.warehouse import MissingTableError, Warehouse
from starflow.streaming.loads import load_star
from starflow.streaming.runner import Runner
from starflow.streaming.sources import stream_log_files, stream_song_files

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]


def _build_delivery(spark: SparkSession, args: argparse.Namespace) -> Delivery:
    return Delivery(spark, args.logs, args.mapping, args.songs)


def _report_orphaned_files(warehouse: Warehouse) -> None:
    """Say which files of earlier runs have left their tables but are still on disk."""
    if leftovers := inspection.retired_storage(warehouse):
        total = sum(size for _, size in leftovers)
        print(
            f"starflow: old rows stay on disk until you delete these folders ({total} bytes):",
            file=sys.stderr,
        )
        print(
            *(f"{size:>15} {folder}" for folder, size in leftovers),
            sep="\n",
            file=sys.stderr,
        )


def reset(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Drop the staging and star tables and create them empty."""
    warehouse = Warehouse(spark, args.warehouse)
    etl.reset_warehouse(warehouse)
    _report_orphaned_files(warehouse)
    return status(spark, args)


def drop(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Drop the named tables, and list the folders that are then left to delete."""
    Warehouse(spark, args.warehouse).drop(*args.tables)
    return retired(spark, args)


def erase(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Erase the users who closed their account from all tables."""
    warehouse = Warehouse(spark, args.warehouse)
    erasure.erase_closed_accounts(warehouse)
    _report_orphaned_files(warehouse)
    return status(spark, args)


def load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append a delivery to staging, then fill the star from staging."""
    etl.run_etl(
        Warehouse(spark, args.warehouse),
        _build_delivery(spark, args),
        strict=args.strict,
        load_id=args.load_id,
    )
    return status(spark, args)


def refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Reset the warehouse and load a delivery."""
    warehouse = Warehouse(spark, args.warehouse)
    etl.full_refresh(warehouse, _build_delivery(spark, args), strict=args.strict)
    _report_orphaned_files(warehouse)
    return status(spark, args)


def update(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append a delivery to staging, and add to the star only the rows that it lacks."""
    incremental.load_increment(
        Warehouse(spark, args.warehouse), _build_delivery(spark, args), args.load_id
    )
    return status(spark, args)


def stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the files that are new since the checkpoint into staging and the star."""
    arrivals = stream_log_files(spark, args.logs), stream_song_files(spark, args.songs)
    runner = Runner(args.checkpoint, args.interval)
    query = load_star(
        Warehouse(spark, args.warehouse),
        read_json_paths(spark, args.mapping),
        *arrivals,
        runner,
    )
    query.awaitTermination()
    return status(spark, args)


def check(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Report the records of a delivery that a load would reject."""
    return rejected_records(
        Delivery(spark, args.logs, args.mapping, args.songs, line_numbers=True)
    )


def files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the files under a prefix."""
    return list_source_files(spark, args.prefix)


def pack(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Pack the song files under a prefix into the warehouse's song archive."""
    archive_song_files(Warehouse(spark, args.warehouse), read_files(spark, args.prefix))
    return status(spark, args)


def compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge the small files that many appends leave behind."""
    warehouse = Warehouse(spark, args.warehouse)
    for table in warehouse.tables():
        upkeep.compact(warehouse, table, args.target_mib << 20)
    _report_orphaned_files(warehouse)
    return status(spark, args)


def status(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the size of every table."""
    warehouse = Warehouse(spark, args.warehouse)
    if not (tables := warehouse.tables()):
        raise MissingTableError(f"no tables in {warehouse.location}")
    return inspection.table_sizes(warehouse, tables)


def retired(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the folders that no table uses any more, so that their space can be reclaimed."""
    folders = inspection.retired_storage(Warehouse(spark, args.warehouse))
    return spark.createDataFrame(folders, "folder string, bytes bigint")


def sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL query over the tables."""
    Warehouse(spark, args.warehouse).register_views()
    return spark.sql(args.query)


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made job on a data folder."""
    return all_jobs()[args.job](spark, args.data_dir)


def build_parser() -> argparse.ArgumentParser:
    result = argparse.ArgumentParser(add_help=False)
    result.add_argument(
        "--output",
        help="write the result to this new folder as Parquet instead of showing it",
    )
    result.add_argument(
        "--rows", type=int, default=20, help="how many rows to show (default: 20)"
    )
    warehouse = argparse.ArgumentParser(add_help=False)
    warehouse.add_argument("warehouse", help="the warehouse's folder")
    delivery = argparse.ArgumentParser(add_help=False)
    delivery.add_argument("--logs", required=True, help="prefix of the JSON Lines logs")
    delivery.add_argument(
        "--mapping", required=True, help="file with one JSON path per staging column"
    )
    delivery.add_argument(
        "--songs", required=True, help="prefix of the JSON song files"
    )
    strict = argparse.ArgumentParser(add_help=False)
    strict.add_argument(
        "--strict",
        action="store_true",
        help="fail on a faulty row instead of quarantining it",
    )

    parser = argparse.ArgumentParser(prog="starflow", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Command, *parents: argparse.ArgumentParser, **options
    ) -> argparse.ArgumentParser:
        summary = command.__doc__
        added = commands.add_parser(
            command.__name__,
            help=summary,
            description=summary,
            parents=[*parents, result],
            **options,
        )
        added.set_defaults(command=command)
        return added

    add(reset, warehouse)
    add(load, warehouse, delivery, strict).add_argument(
        "--load-id", help="a name that makes the load safe to restart"
    )
    add(refresh, warehouse, delivery, strict)
    add(update, warehouse, delivery).add_argument(
        "--load-id", required=True, help="a name for this delivery"
    )
    streaming = add(stream, warehouse, delivery)
    streaming.add_argument(
        "--checkpoint",
        required=True,
        help="folder in which the stream keeps its progress",
    )
    streaming.add_argument(
        "--interval",
        help="keep running and look for files this often, such as '1 minute'",
    )
    add(check, delivery)
    add(files).add_argument("prefix")
    add(pack, warehouse).add_argument("prefix")
    add(compact, warehouse).add_argument(
        "--target-mib", type=int, default=128, help="file size (default: 128)"
    )
    add(drop, warehouse).add_argument("tables", nargs="+")
    add(erase, warehouse)
    add(status, warehouse)
    add(retired, warehouse)
    add(sql, warehouse).add_argument("query")
    jobs = all_jobs()
    listing = "\n".join(
        f"  {name:26}{inspect.getdoc(job)}" for name, job in jobs.items()
    )
    running = add(
        run,
        epilog=f"jobs:\n{listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    running.add_argument("job", choices=jobs, metavar="job")
    running.add_argument("data_dir")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = (
        SparkSession.builder.appName("starflow")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    try:
        rows = args.command(spark, args)
    except (ConstraintError, FileNotFoundError, MissingTableError) as error:
        print(f"starflow: {error}", file=sys.stderr)
        return 1
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(args.rows, truncate=False)
    return 0
