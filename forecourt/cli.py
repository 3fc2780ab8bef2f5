"""Fuel-price jobs on Apache Spark."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame

from forecourt.functions.times import DAY_FIRST_FORMATS
from forecourt.jobs import find_jobs, writes_tables
from forecourt.plans.archive import archive_before, summarize_tiers
from forecourt.plans.cleaning import CleaningRules
from forecourt.plans.refresh import RefreshConfig, build_refresh_report, run_pipeline
from forecourt.plans.star import Star
from forecourt.plans.star_reports import run_star_sql
from forecourt.schemas import MAX_PRICE, MIN_PRICE
from forecourt.session import build_session
from forecourt.sources.store import Store


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("forecourt").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="forecourt", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="describe every job").set_defaults(
        command=_list_jobs
    )

    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="such as local[8]; not needed under spark-submit"
    )
    common.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
    )
    common.add_argument(
        "--rows", type=int, default=20, help="rows to show without --save"
    )

    run = subparsers.add_parser(
        "run", parents=[common], help="run one job on a folder of tables"
    )
    run.add_argument("job", choices=find_jobs(), metavar="JOB")
    run.add_argument("data_dir", help="the folder of input tables")
    run.add_argument("--output-dir", help="where the job keeps its tables between runs")
    run.set_defaults(command=_run_job)

    refresh = subparsers.add_parser(
        "refresh", parents=[common], help="load the star from files"
    )
    refresh.add_argument(
        "data_dir", help="the folder with catalogue, sales sheet and gazetteer"
    )
    refresh.add_argument(
        "landing_dir", help="the folder of delivered CSV files and workbooks"
    )
    refresh.add_argument("output_dir", help="where the export, dimensions and star go")
    refresh.add_argument(
        "--sales-csv", help="the sales sheet as published, instead of the table"
    )
    refresh.add_argument(
        "--coordinates-csv", help="known positions: address, latitude, longitude"
    )
    refresh.add_argument(
        "--day-first", action="store_true", help="also accept dd/MM/yyyy dates"
    )
    refresh.add_argument(
        "--date-format",
        action="append",
        default=[],
        help="also accept this Spark datetime pattern",
    )
    refresh.add_argument(
        "--period",
        nargs=2,
        type=_month,
        metavar="YYYY-MM",
        help="the first and last month to load",
    )
    refresh.add_argument(
        "--min-price", type=float, default=MIN_PRICE, help="in cents a litre"
    )
    refresh.add_argument(
        "--max-price", type=float, default=MAX_PRICE, help="in cents a litre"
    )
    refresh.add_argument(
        "--source-headings", action="store_true", help="use them in the export"
    )
    refresh.add_argument(
        "--rebuild-dimensions", action="store_true", help="do not reuse them"
    )
    refresh.set_defaults(command=_refresh)

    archive = subparsers.add_parser(
        "archive", parents=[common], help="retire a star's old months"
    )
    archive.add_argument("output_dir", help="the folder that the star was loaded into")
    archive.add_argument(
        "cutoff", type=_month, metavar="YYYY-MM", help="the first month to keep"
    )
    archive.set_defaults(command=_archive)

    sql = subparsers.add_parser("sql", parents=[common], help="query a stored star")
    sql.add_argument("output_dir", help="the folder that the star was loaded into")
    sql.add_argument(
        "statement", help="SQL over fuel_data, fuel_details and geo_mapping"
    )
    sql.set_defaults(command=_query_star)
    return parser


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _list_jobs(_: argparse.Namespace) -> None:
    lines = []
    for module, jobs in groupby(find_jobs().values(), key=lambda job: job.__module__):
        lines.append(module)
        lines += [
            f"  {job.__name__:32}{inspect.getdoc(job).splitlines()[0]}" for job in jobs
        ]
    print("\n".join(lines))


def _run_job(options: argparse.Namespace) -> None:
    job = find_jobs()[options.job]
    if options.output_dir and not writes_tables(job):
        raise SystemExit(
            f"{options.job} keeps no tables; use --save to write its result"
        )
    job_kwargs = {"output_dir": options.output_dir} if options.output_dir else {}
    _output_result(
        job(build_session(options.master), options.data_dir, **job_kwargs), options
    )


def _refresh(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    date_formats = (
        *options.date_format,
        *(DAY_FIRST_FORMATS if options.day_first else ()),
    )
    config = RefreshConfig(
        options.data_dir,
        options.landing_dir,
        options.output_dir,
        sales_csv=options.sales_csv,
        rules=CleaningRules(options.min_price, options.max_price, date_formats),
        reuse_dimensions=not options.rebuild_dimensions,
        coordinates_csv=options.coordinates_csv,
        source_headings=options.source_headings,
    )
    run_pipeline(
        spark, config.for_months(*options.period) if options.period else config
    )
    _output_result(
        build_refresh_report(Star.read(Store(spark, options.output_dir))), options
    )


def _archive(options: argparse.Namespace) -> None:
    store = _load_store(options)
    archive_before(store, options.cutoff)
    _output_result(summarize_tiers(store), options)


def _query_star(options: argparse.Namespace) -> None:
    _output_result(
        run_star_sql(Star.read(_load_store(options)), options.statement), options
    )


def _load_store(options: argparse.Namespace) -> Store:
    store = Store(build_session(options.master), options.output_dir)
    if not store.version:
        raise SystemExit(f"nothing has been loaded into {store.root}")
    return store


def _output_result(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.rows, truncate=60)
