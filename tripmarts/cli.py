"""Load, clean and analyse monthly cab trip files with Spark."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmarts.plans import build, end_to_end, ingest, refresh, reports, serve
from tripmarts.plans.warehouse import RAW, Warehouse
from tripmarts.queries.catalog import discover_queries
from tripmarts.session import build_session, checkpoint
from tripmarts.sources import deliveries
from tripmarts.sources.database import Database
from tripmarts.sources.files import SharedPath
from tripmarts.sources.tables import MissingTableError
from tripmarts.streaming import closed_days, monitor, tables
from tripmarts.streaming.landing import LandingZone

log = logging.getLogger("tripmarts")

_MAX_DISPLAY_ROWS = 100

_STREAMS = {
    "raw-load": tables.stream_raw_load,
    "warehouse": tables.stream_warehouse,
    "staged-trips": tables.stream_staged_trips,
    "hourly-demand": tables.stream_hourly_demand,
    "top-zones": tables.stream_top_zones,
    "zone-demand": tables.stream_zone_demand,
    "reversals": tables.stream_reversal_matches,
    "quality": monitor.stream_quality_monitor,
    "closed-days": closed_days.stream_closed_days,
}


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _get_month_range(args: argparse.Namespace) -> list[date] | None:
    return deliveries.month_range(*args.months) if args.months else None


def _show(df: DataFrame) -> None:
    """Print the first rows without truncating values. Spark adds a footer if rows are omitted."""
    df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        _show(df)


def _fetch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy a range of monthly files from the source to the landing folder."""
    _show(
        deliveries.fetch_months(
            spark,
            args.origin,
            args.landing,
            deliveries.month_range(args.first, args.last),
        )
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append new deliveries to the raw table. Safe to retry after a failure."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.again:
        ingest.append_folder(warehouse, args.landing)
    else:
        ingest.load_new_deliveries(warehouse, args.landing)
    _show(ingest.folder_report(warehouse, args.landing))


def _load_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the deliveries in a folder to the raw table of a relational database."""
    _show(
        ingest.load_database(
            deliveries.read_folder(spark, args.landing), Database(spark, args.jdbc_url)
        )
    )


def _verify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the raw table's schema, five sample rows, row count, null counts and value ranges."""
    landing_deliveries = (
        deliveries.list_deliveries(spark, args.landing) if args.landing else []
    )
    profile = ingest.verify_load(
        Warehouse(spark, args.warehouse)[RAW].read(), landing_deliveries
    )
    profile.columns.show(profile.columns.count(), truncate=False)
    _show(profile.sample)
    _show(profile.summary)


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild staging and the marts in full from the raw table."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.resume:
        build.rebuild_stale_tables(warehouse)
    else:
        build.build_all(warehouse)
    _show(build.summarize_tables(warehouse))


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally refresh staging and the marts from the raw table, recomputing only changed dates."""
    refresh.refresh(Warehouse(spark, args.warehouse))


def _reissue(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace a month's raw rows with a corrected file and refresh downstream tables."""
    refresh.reissue_delivery(
        Warehouse(spark, args.warehouse), SharedPath(spark, args.delivery)
    )


def _check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the data quality checks. Exits with status 1 if any fails."""
    report_df = serve.check_tables(Warehouse(spark, args.warehouse))
    _show(report_df)
    return 0 if report_df.filter("NOT passed").isEmpty() else 1


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> int:
    """Show the dates where the marts do not match the staged trips. Exits with status 1 if there are any."""
    mismatches_df = checkpoint(
        reports.reconcile(Warehouse(spark, args.warehouse)).filter("status != 'ok'")
    )
    _write_or_show(mismatches_df.orderBy("trip_date"), args.output)
    return 0 if mismatches_df.isEmpty() else 1


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run an audit, analysis or model on the stored raw rows or trips."""
    zones_df = spark.read.parquet(args.zones) if args.zones else None
    _write_or_show(
        reports.run_report(
            Warehouse(spark, args.warehouse),
            args.name,
            _get_month_range(args),
            zones_df,
        ),
        args.output,
    )


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the data for each dashboard chart and preview."""
    for name, df in vars(
        serve.read_dashboard(Warehouse(spark, args.warehouse))
    ).items():
        print(name)
        _show(df)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the full pipeline: load, verify, stage, build, check and write the dashboard data."""
    _show(end_to_end.run_pipeline(args.landing, Warehouse(spark, args.warehouse)))


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a Spark SQL query on the warehouse tables."""
    Warehouse(spark, args.warehouse).register_views(months=_get_month_range(args))
    _write_or_show(spark.sql(args.statement), args.output)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the five marts in a relational database for downstream tools."""
    serve.export_marts(
        Warehouse(spark, args.warehouse), Database(spark, args.jdbc_url), args.schema
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the available landing files, or keep polling for new ones."""
    landing = LandingZone(
        args.landing, files_per_batch=args.files_per_batch, poll_every=args.every
    )
    options = {"first_month": args.first_month} if args.job == "closed-days" else {}
    _STREAMS[args.job](
        landing, Warehouse(spark, args.warehouse), **options
    ).awaitTermination()


def _close_days(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the dates still open in the closed-days stream. Subsequent rows for those dates count as late."""
    closed_days.close_days(Warehouse(spark, args.warehouse), args.before)


def _list_expired(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders that the latest table versions no longer reference. Nothing is deleted."""
    for folder in Warehouse(spark, args.warehouse).unused_folders(args.versions_kept):
        print(folder)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a folder of tables."""
    _write_or_show(discover_queries()[args.name](spark, args.data_dir), args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tripmarts", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    fetch = add_command("fetch", _fetch, "origin", "landing")
    fetch.add_argument("first", type=_parse_month, help="YYYY-MM")
    fetch.add_argument("last", type=_parse_month, help="YYYY-MM")
    load = add_command("load", _load, "landing", "warehouse")
    load.add_argument(
        "--again",
        action="store_true",
        help="also append deliveries that were loaded before",
    )
    add_command("load-database", _load_database, "landing", "jdbc_url")
    verify = add_command("verify", _verify, "warehouse")
    verify.add_argument(
        "--landing",
        help="show the columns as each delivery of this folder declares them",
    )
    rebuild = add_command("build", _build, "warehouse")
    rebuild.add_argument(
        "--resume",
        action="store_true",
        help="skip the tables that are already finished",
    )
    add_command("refresh", _refresh, "warehouse")
    add_command("reissue", _reissue, "delivery", "warehouse")
    add_command("check", _check, "warehouse")
    reconcile = add_command("reconcile", _reconcile, "warehouse")
    report = add_command("report", _report, "warehouse")
    report.add_argument(
        "name", choices=reports.REPORTS, metavar="name", help="one of: %(choices)s"
    )
    report.add_argument("--zones", help="the zone lookup, as Parquet")
    add_command("dashboard", _dashboard, "warehouse")
    add_command("run", _run, "landing", "warehouse")
    sql = add_command("sql", _sql, "warehouse", "statement")
    export = add_command("export", _export, "warehouse", "jdbc_url")
    export.add_argument("--schema", help="the database schema for the marts")
    stream = add_command("stream", _stream, "landing", "warehouse")
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "--every", help='keep running and look for files this often, such as "1 minute"'
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--first-month",
        type=_parse_month,
        metavar="YYYY-MM",
        help="closed-days awaits each month from it",
    )
    close = add_command("close-days", _close_days, "warehouse")
    close.add_argument(
        "--before",
        type=date.fromisoformat,
        default=date.max,
        help="leave this and later dates open",
    )
    expired = add_command("expired", _list_expired, "warehouse")
    expired.add_argument(
        "--versions-kept", type=int, choices=range(1, 1000), default=2, metavar="N"
    )
    query = add_command("query", _query, "data_dir")
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of: %(choices)s"
    )
    for subparser in (report, sql):
        subparser.add_argument(
            "--months",
            nargs=2,
            type=_parse_month,
            metavar="YYYY-MM",
            help="the first and last month to read",
        )
    for subparser in (reconcile, report, sql, query):
        subparser.add_argument(
            "--output",
            help="a new folder for the result as Parquet; without it, 100 rows are shown",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return args.action(build_session(), args) or 0
    except (MissingTableError, FileNotFoundError) as error:
        log.error("%s", error)
        return 2
