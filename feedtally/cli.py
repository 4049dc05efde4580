"""Command-line interface: `python -m feedtally <command>`, or `spark-submit` on a cluster."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import functions as F
from pyspark.sql.functions import count

from feedtally.functions.names import Dialect
from feedtally.operators.findings import ScanOptions
from feedtally.plans import merges, yearly
from feedtally.plans.load import FeedError, load_feeds
from feedtally.plans.resume import sync_downloads
from feedtally.plans.statistics import REPORTS, run_statistics, stored_names
from feedtally.plans.worksheet import register_views, run_worksheet
from feedtally.queries.catalog import get_query_registry
from feedtally.schemas import CVE, DICT
from feedtally.session import build_session
from feedtally.sinks.reports import ReportFormat
from feedtally.sources.archives import ALL_CONTAINERS, ZIP_ONLY
from feedtally.sources.cve_feed import FEED_YEARS
from feedtally.storage.scratch import scratch_scope
from feedtally.storage.warehouse import Warehouse

# Loaders for the stored tables that reports can be built from.
_STAT_INPUT_LOADERS = {
    "names": stored_names,
    "years": lambda warehouse: stored_names(warehouse, {CVE: yearly.MENTIONS_TABLE}),
    "merged": merges.stored_products,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.run in (_handle_put, _handle_sync) and not _get_feed_folders(args):
        parser.error(f"{args.command} needs --dictionary, --feeds or both")
    if args.run is _handle_stat and (args.input, args.feed) == ("years", DICT):
        parser.error("the dictionary has no years")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        with scratch_scope():
            args.run(Warehouse(build_session(), args.warehouse), args)
    except (FeedError, FileExistsError, FileNotFoundError) as error:
        print(f"feedtally: {error}", file=sys.stderr)
        return 1
    return 0


def _get_feed_folders(args: argparse.Namespace) -> dict[str, str]:
    folders = {DICT: args.dictionary, CVE: args.feeds}
    return {feed: folder for feed, folder in folders.items() if folder}


def _build_scan_options(args: argparse.Namespace) -> ScanOptions:
    first_year, last_year = args.years
    containers = ALL_CONTAINERS if args.any_container else ZIP_ONLY
    return ScanOptions(range(first_year, last_year + 1), containers, args.dialect)


def _handle_put(warehouse: Warehouse, args: argparse.Namespace) -> None:
    load_log = load_feeds(
        warehouse, _get_feed_folders(args), _build_scan_options(args), args.strict
    )
    totals = [
        F.sum(column).alias(column) for column in ("rows_loaded", "names_rejected")
    ]
    summary = load_log.groupBy("feed", "status").agg(count("*").alias("files"), *totals)
    summary.orderBy("feed", "status").show()


def _handle_sync(warehouse: Warehouse, args: argparse.Namespace) -> None:
    num_changed = sync_downloads(
        warehouse, _get_feed_folders(args), _build_scan_options(args)
    )
    print(f"{num_changed} archives were new, changed or gone")


def _handle_stat(warehouse: Warehouse, args: argparse.Namespace) -> None:
    report_format = ReportFormat(args.quote, args.single_file)
    run_statistics(
        warehouse, _STAT_INPUT_LOADERS[args.input](warehouse), args.feed, report_format
    )
    for report in REPORTS:
        print(warehouse.output(f"{report}.csv").path())


def _handle_compare(warehouse: Warehouse, _args: argparse.Namespace) -> None:
    run_worksheet(warehouse, stored_names(warehouse)).show(truncate=False)


def _handle_sql(warehouse: Warehouse, args: argparse.Namespace) -> None:
    register_views(stored_names(warehouse))
    for statement in args.statements:
        warehouse.spark.sql(statement).show(args.show, truncate=False)


def _handle_query(warehouse: Warehouse, args: argparse.Namespace) -> None:
    table = warehouse.table(args.name)
    table.replace(get_query_registry()[args.name](warehouse.spark, args.data_dir))
    print(table.path())


def _handle_compact(warehouse: Warehouse, args: argparse.Namespace) -> None:
    for name in args.tables:
        warehouse.table(name).compact()


def _handle_superseded(warehouse: Warehouse, _args: argparse.Namespace) -> None:
    for folder in warehouse.superseded():
        print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="feedtally")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument(
            "warehouse", help="folder that holds the tables and reports"
        )
        subparser.set_defaults(run=handler)
        return subparser

    put = add_command("put", _handle_put, "load downloaded feeds into the name tables")
    _add_feed_arguments(put)
    put.add_argument(
        "--strict", action="store_true", help="fail on any fault or missing year"
    )

    sync = add_command(
        "sync",
        _handle_sync,
        "load only new and changed downloads, and renew the reports",
    )
    _add_feed_arguments(sync)

    stat = add_command(
        "stat", _handle_stat, "rebuild the product tables and write the three reports"
    )
    stat.add_argument(
        "--feed", choices=(CVE, DICT), default=CVE, help="the feed to report on"
    )
    stat.add_argument(
        "--input",
        choices=_STAT_INPUT_LOADERS,
        default="names",
        help="the name tables, the refreshed years or the merged products (default: %(default)s)",
    )
    stat.add_argument(
        "--quote", action="store_true", help="quote values as CSV demands"
    )
    stat.add_argument(
        "--single-file", action="store_true", help="write one file per report"
    )

    add_command("compare", _handle_compare, "count what is in one feed only or in both")

    sql = add_command(
        "sql", _handle_sql, "run SQL statements on the four tables, one at a time"
    )
    sql.add_argument("statements", nargs="+", metavar="statement")
    sql.add_argument(
        "--show", type=int, default=100, metavar="ROWS", help="rows to print"
    )

    query = add_command(
        "query", _handle_query, "run a named query and store its result under that name"
    )
    queries = get_query_registry()
    query.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    query.add_argument("data_dir", help="folder that holds the delivered tables")
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {query_fn.__doc__.splitlines()[0]}"
        for name, query_fn in queries.items()
    )

    compact = add_command(
        "compact",
        _handle_compact,
        "merge the small files of tables that grow by appends",
    )
    compact.add_argument("tables", nargs="+", metavar="table")

    add_command(
        "superseded",
        _handle_superseded,
        "list the folders that no table or report uses any more",
    )
    return parser


def _add_feed_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--dictionary", metavar="FOLDER", help="folder with dictionary archives"
    )
    parser.add_argument(
        "--feeds", metavar="FOLDER", help="folder with yearly vulnerability archives"
    )
    parser.add_argument(
        "--years",
        nargs=2,
        type=int,
        default=(FEED_YEARS[0], FEED_YEARS[-1]),
        metavar=("FIRST", "LAST"),
        help="the yearly feeds to load (default: %(default)s)",
    )
    parser.add_argument(
        "--dialect",
        type=Dialect,
        choices=list(Dialect),
        default=Dialect.COMPAT,
        help="how names are split (default: %(default)s)",
    )
    parser.add_argument(
        "--any-container", action="store_true", help="also read gzip and plain files"
    )
