"""Run the daily job, maintain the lake, or compute dashboard views and named queries."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from quotelake.catalog import QUERIES
from quotelake.dashboards.extracts import write_extracts
from quotelake.dashboards.filters import GlobalFilter
from quotelake.dashboards.views import VIEWS
from quotelake.errors import QuotelakeError
from quotelake.gold.snapshots import build_snapshots
from quotelake.plans.daily_run import STAGE_NAMES, DailyRun, Lake
from quotelake.plans.progress import RetryPolicy
from quotelake.plans.reports import REPORTS
from quotelake.schemas import API_RESPONSES
from quotelake.session import build_session
from quotelake.silver.importing import import_dated_files
from quotelake.silver.replay import backfill_from_bronze
from quotelake.sources.market_service import (
    MarketService,
    get_configured_url,
    fetch_pages,
    build_page_requests,
)
from quotelake.streaming.loading import load_new_documents
from quotelake.warehouse.tables import INCREMENTAL_LAYOUT, Warehouse

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 0 on success, or 1 so that schedulers can detect a failed job."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("quotelake").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except QuotelakeError as error:
        logger.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quotelake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    lake = argparse.ArgumentParser(add_help=False)
    lake.add_argument("--lake", required=True, help="root folder or URI of the lake")
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output",
        help="new folder for the whole result as Parquet (default: print the first rows)",
    )

    run = add_command("run", _run, lake)
    source_group = run.add_mutually_exclusive_group()
    source_group.add_argument(
        "--url", help="address of the market service (default: the public one)"
    )
    source_group.add_argument(
        "--responses",
        help="Parquet log of recorded responses, to replay instead of fetching",
    )
    run.add_argument(
        "--pages", type=int, default=1, help="pages of 250 assets to fetch (default: 1)"
    )
    run.add_argument(
        "--stages",
        nargs="+",
        choices=STAGE_NAMES,
        default=STAGE_NAMES,
        help="run only these stages",
    )
    run.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="ISO time of the run (default: now)",
    )
    _add_warehouse_options(run, "crypto_gold")
    run.add_argument(
        "--retry-delay",
        type=float,
        default=RetryPolicy.delay_seconds,
        help="seconds between attempts",
    )
    run.add_argument(
        "--lossless",
        action="store_true",
        help="build exactly one fact per asset and instant",
    )
    run.add_argument(
        "--all-silver-runs",
        action="store_true",
        help="build gold from every stored silver run",
    )

    _add_warehouse_options(
        add_command("catch-up", _catch_up, lake), "crypto_incremental"
    )

    backfill = add_command("backfill", _backfill, lake)
    backfill.add_argument(
        "run_dates", nargs="+", type=date.fromisoformat, metavar="DATE"
    )

    import_silver = add_command("import-silver", _import_silver, lake)
    import_silver.add_argument(
        "source", help="folder with one Parquet file per YYYY/MM/DD"
    )

    extracts = add_command("extracts", _write_extracts, lake)
    extracts.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="date to store them under (default: today)",
    )

    dashboard = add_command("dashboard", _dashboard, lake, output)
    dashboard.add_argument("view", choices=VIEWS)
    dashboard.add_argument(
        "--assets", nargs="+", metavar="ID", help="only these assets"
    )
    dashboard.add_argument("--start", type=date.fromisoformat, help="first date")
    dashboard.add_argument("--end", type=date.fromisoformat, help="last date")
    dashboard.add_argument(
        "--max-rank", type=int, help="only snapshots with at most this rank"
    )

    add_command("report", _report, lake, output).add_argument("name", choices=REPORTS)

    query = add_command("query", _query, output)
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the list command"
    )
    query.add_argument("--data-dir", required=True, help="dataset folder")

    add_command("list", _list)
    return parser


def _add_warehouse_options(
    parser: argparse.ArgumentParser, default_database: str
) -> None:
    parser.add_argument(
        "--database",
        default=default_database,
        help="warehouse database (default: %(default)s)",
    )
    parser.add_argument(
        "--catalog",
        help="Spark catalog that manages it (default: Parquet in LAKE/warehouse/DATABASE)",
    )


def _run(arguments: argparse.Namespace) -> None:
    """Run the daily job, or resume it by passing the same run time again."""
    spark = _get_session()
    url = arguments.url or get_configured_url(spark)

    def load_responses() -> DataFrame:
        if arguments.responses:
            return spark.read.schema(API_RESPONSES).parquet(arguments.responses)
        return fetch_pages(
            build_page_requests(spark, arguments.pages), MarketService(url)
        )

    job = DailyRun(
        Lake.under(spark, arguments.lake),
        _get_warehouse(arguments),
        run_time=arguments.run_time or datetime.now(UTC),
        retry_policy=RetryPolicy(delay_seconds=arguments.retry_delay),
        lossless=arguments.lossless,
        all_silver_runs=arguments.all_silver_runs,
    )
    logger.info(
        "To resume this run after a stop, pass --run-time %s", job.run_time.isoformat()
    )
    job.run(
        {
            name: stage
            for name, stage in job.stages(load_responses).items()
            if name in arguments.stages
        }
    )


def _catch_up(arguments: argparse.Namespace) -> None:
    """Incrementally load snapshots from new bronze documents into a warehouse, without rebuilding silver and gold."""
    lake = Lake.under(_get_session(), arguments.lake)
    warehouse = replace(_get_warehouse(arguments), layout=INCREMENTAL_LAYOUT)
    checkpoint_path = f"{lake.progress_root}/catch-up/{warehouse.database}"
    load_new_documents(
        lake.bronze.stream_with_repeats(),
        warehouse,
        checkpoint_path,
        datetime.now(UTC).date(),
    )


def _backfill(arguments: argparse.Namespace) -> None:
    """Rebuild the silver runs for past dates from bronze."""
    lake = Lake.under(_get_session(), arguments.lake)
    backfill_from_bronze(lake.bronze.read(), lake.silver, arguments.run_dates)


def _import_silver(arguments: argparse.Namespace) -> None:
    """Import silver runs written by another tool."""
    run_dates = import_dated_files(
        arguments.source, Lake.under(_get_session(), arguments.lake).silver
    )
    logger.info("Imported %d runs", len(run_dates))


def _write_extracts(arguments: argparse.Namespace) -> None:
    """Write all dashboard views for the latest complete gold run to LAKE/extracts."""
    snapshots = build_snapshots(
        Lake.under(_get_session(), arguments.lake).gold.latest()
    )
    write_extracts(
        snapshots,
        f"{arguments.lake}/extracts",
        arguments.run_date or datetime.now(UTC).date(),
    )


def _dashboard(arguments: argparse.Namespace) -> None:
    """Compute a dashboard view on the lake's latest complete gold run."""
    star = Lake.under(_get_session(), arguments.lake).gold.latest()
    global_filter = GlobalFilter(
        arguments.assets, arguments.start, arguments.end, arguments.max_rank
    )
    _write_or_show(global_filter.view(star, arguments.view), arguments.output)


def _report(arguments: argparse.Namespace) -> None:
    """Run an audit or an analysis on the lake."""
    _write_or_show(
        REPORTS[arguments.name].run(Lake.under(_get_session(), arguments.lake)),
        arguments.output,
    )


def _query(arguments: argparse.Namespace) -> None:
    """Run a named report or job on a dataset directory."""
    _write_or_show(
        QUERIES[arguments.name](_get_session(), arguments.data_dir), arguments.output
    )


def _list(_arguments: argparse.Namespace) -> None:
    """List the named reports and jobs."""
    for name, query in QUERIES.items():
        print(f"{name:28}{query.__doc__.splitlines()[0]}")


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _get_warehouse(arguments: argparse.Namespace) -> Warehouse:
    if arguments.catalog:
        return Warehouse(
            _get_session(), f"{arguments.catalog}.{arguments.database}", provider=None
        )
    return Warehouse(
        _get_session(),
        arguments.database,
        f"{arguments.lake}/warehouse/{arguments.database}",
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)
