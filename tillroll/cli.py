"""Run the jobs from a shell or spark-submit. Folders may be on any Hadoop file system."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll import queries
from tillroll.plans import export, load, prepare, refresh, star, upsert
from tillroll.schema import HOME_COUNTRY
from tillroll.session import build_session
from tillroll.sinks.csv import write_csv
from tillroll.sources.csv_audit import check_files, read_inferred
from tillroll.storage.store import Store
from tillroll.streaming import alerts, ingest, reports, sessions, trending
from tillroll.streaming.runner import read_invoice_line_stream

STREAMS = {
    "monthly-revenue": reports.track_monthly_revenue,
    "customer-profiles": reports.track_customer_profiles,
    "return-rates": reports.track_return_rates,
    "trending-products": trending.track_trending_products,
    "sessions": sessions.track_sessions,
    "quick-returns": alerts.track_quick_returns,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run its command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    args.run(args)


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The functions in :mod:`tillroll.queries` that need nothing but a data folder."""
    found = {}
    for entry in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, value in vars(importlib.import_module(entry.name)).items():
            if inspect.isfunction(value) and value.__module__ == entry.name:
                parameters = inspect.signature(value).parameters.values()
                if [p.name for p in parameters if p.default is p.empty] == [
                    "spark",
                    "data_dir",
                ]:
                    found[name] = value
    return dict(sorted(found.items()))


def _prepare(args: argparse.Namespace) -> None:
    """Convert ZIP archives of workbooks to CSV, resuming an earlier run."""
    prepare.prepare_dataset(build_session(), args.archives, args.output)


def _export(args: argparse.Namespace) -> None:
    """Write the thirteen standard reports of a folder of CSV files or of a stored table."""
    export.export_all(
        build_session(), args.input, args.output, args.home, args.single_files
    )


def _run(args: argparse.Namespace) -> None:
    """Go from ZIP archives to the thirteen standard reports."""
    export.archives_to_reports(build_session(), args.archives, args.output)


def _check(args: argparse.Namespace) -> None:
    """Check a folder of CSV files before loading it."""
    _show_or_write(check_files(build_session(), args.csv), args.output)


def _infer(args: argparse.Namespace) -> None:
    """Read CSV files that share one header with inferred types, and store them as Parquet."""
    table = read_inferred(build_session(), args.csv)
    table.printSchema()
    table.write.parquet(args.parquet)


def _load(args: argparse.Namespace) -> None:
    """Load new CSV files into the typed invoice table."""
    load.load_invoice_table(build_session(), args.csv, args.table)


def _merge(args: argparse.Namespace) -> None:
    """Merge re-sent invoices (Parquet) into a table of stored lines."""
    spark = build_session()
    if args.start_from:
        upsert.initialize_table(spark.read.parquet(args.start_from), args.table)
    upsert.upsert_resent_invoices(spark.read.parquet(args.resent), args.table)


def _refresh(args: argparse.Namespace) -> None:
    """Add a delivery of lines (Parquet) to the stored monthly revenue."""
    delivery = build_session().read.parquet(args.delivery)
    _show_or_write(
        refresh.apply_delivery(delivery, args.report, args.delivery_id), args.output
    )


def _ingest(args: argparse.Namespace) -> None:
    """Stream landing CSV files into a typed invoice table."""
    ingest.ingest_csv(
        build_session(), args.landing, args.table, args.every
    ).awaitTermination()


def _track(args: argparse.Namespace) -> None:
    """Keep a report current from landing Parquet files of lines."""
    lines = read_invoice_line_stream(build_session(), args.landing)
    STREAMS[args.report](lines, args.store, args.every).awaitTermination()


def _publish(args: argparse.Namespace) -> None:
    """Write a stored table as facts with product, date and customer dimensions."""
    star.publish(load.read_invoice_table(build_session(), args.table), args.output)


def _compact(args: argparse.Namespace) -> None:
    """Unite the folders that many loads, merges or batches have left in a stored table."""
    Store(build_session(), args.table).compact()


def _query(args: argparse.Namespace) -> None:
    """Run a ready-made query on a data folder."""
    _show_or_write(args.query(build_session(), args.data_dir), args.output)


def _list(args: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in available_queries().items():
        print(f"{name:28}{query.__doc__.splitlines()[0]}")


def _query_named(name: str) -> Callable[[SparkSession, str], DataFrame]:
    if name not in (known := available_queries()):
        raise argparse.ArgumentTypeError(
            f"no query is called {name!r}; `list` shows them all"
        )
    return known[name]


def _show_or_write(rows: DataFrame, folder: str | None) -> None:
    if folder is None:
        rows.show(truncate=60)
    else:
        write_csv(rows, folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    shown = argparse.ArgumentParser(add_help=False)
    shown.add_argument(
        "--output", help="write all rows to this folder as CSV instead of a preview"
    )
    streamed = argparse.ArgumentParser(add_help=False)
    streamed.add_argument(
        "--every", help='keep running at this interval, such as "5 minutes"'
    )
    stream_name = argparse.ArgumentParser(add_help=False)
    stream_name.add_argument("report", choices=STREAMS)
    query_name = argparse.ArgumentParser(add_help=False)
    query_name.add_argument("query", type=_query_named, metavar="name")

    def command(
        run: Callable, *arguments: str, parents: Sequence = ()
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"),
            help=run.__doc__,
            description=run.__doc__,
            parents=parents,
        )
        for argument in arguments:
            added.add_argument(argument)
        added.set_defaults(run=run)
        return added

    command(_prepare, "archives", "output")
    exporting = command(_export, "input", "output")
    exporting.add_argument(
        "--home", default=HOME_COUNTRY, help="the market that is no export"
    )
    exporting.add_argument(
        "--single-files", action="store_true", help="one file for every report"
    )
    command(_run, "archives", "output")
    command(_check, "csv", parents=[shown])
    command(_infer, "csv", "parquet")
    command(_load, "csv", "table")
    merging = command(_merge, "resent", "table")
    merging.add_argument(
        "--start-from", help="Parquet lines with which to start a new table"
    )
    command(_refresh, "delivery", "delivery_id", "report", parents=[shown])
    command(_ingest, "landing", "table", parents=[streamed])
    command(_track, "landing", "store", parents=[stream_name, streamed])
    command(_publish, "table", "output")
    command(_compact, "table")
    command(_query, "data_dir", parents=[query_name, shown])
    command(_list)
    return parser
