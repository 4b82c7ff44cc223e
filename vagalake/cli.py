"""Load the lake of a job marketplace, write its monthly report, and run analyses and streams on it."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vagalake.catalog import find_queries, takes
from vagalake.days import Days, Month
from vagalake.plans.candidate_months import store_candidate_months
from vagalake.plans.compaction import ROWS_PER_FILE, compact_days
from vagalake.plans.erasure import erase_from_lake
from vagalake.plans.inventory import check_day_drift
from vagalake.plans.lake_checks import CHECKED_COLUMNS, SHIFT_LIMIT, check_month
from vagalake.plans.runs import (
    DEFAULT_RELOAD_DATASETS,
    refresh_month,
    reload_days,
    repair_days,
)
from vagalake.plans.workspace import (
    RECIPES,
    Workspace,
    resolve_dataset,
    resolve_datasets,
)
from vagalake.reports.adhoc import ChartRequest, SummaryRequest, write_requested_tables
from vagalake.reports.monthly import write_report
from vagalake.session import build_session
from vagalake.settings import BLOCKED_EMPLOYERS, DEFAULT_SETTINGS, LoadSettings
from vagalake.sources.lake import Lake
from vagalake.sources.log_files import LANDED_LOG, land_log_files
from vagalake.streaming import applications, requests
from vagalake.streaming.feeds import read_feed

LOG_STREAMS = {
    "job-searches": requests.start_job_searches,
    "service-health": requests.start_service_health,
    "recruiter-sessions": requests.start_recruiter_sessions,
}


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load, enrich and merge all that a month's report needs, skipping the days already stored."""
    print(
        *refresh_month(
            _open_workspace(spark, args), Month(args.year, args.month), args.overwrite
        ),
        sep="\n",
    )


def reload(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace a range of days in the named datasets, to pick up rows that arrived late."""
    days = Days.between(args.first, args.last)
    print(
        *reload_days(_open_workspace(spark, args), args.datasets, days, args.overwrite),
        sep="\n",
    )


def repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace only those stored days of a range that late rows or corrected lookups have changed."""
    print(
        *repair_days(
            _open_workspace(spark, args),
            args.datasets,
            Days.between(args.first, args.last),
        ),
        sep="\n",
    )


def status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Tell which days of a range each dataset lacks."""
    data = _open_workspace(spark, args)
    days = Days.between(args.first, args.last)
    for dataset in resolve_datasets(args.datasets):
        print(f"{dataset} lacks: {data.lake.missing_days(dataset, days)}")
        if args.stale:
            stale = check_day_drift(data, dataset, days).filter("stale")
            print(f"{dataset} is stale on: {Days.seen_in(stale, 'partition_date')}")


def check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compare a month's stored columns with the three months before, and exit with an error if any has shifted."""
    columns: dict = {}
    for name, column in (listed.rsplit(".", 1) for listed in args.columns):
        columns.setdefault(resolve_dataset(name), []).append(column)
    lake = _open_workspace(spark, args).lake
    month = Month(args.year, args.month)
    checks = check_month(
        lake, month, args.output, columns or CHECKED_COLUMNS, args.shift_limit
    )
    if not checks.passed:
        raise SystemExit(f"Failed: {', '.join(checks.failed)}")
    print("All checks passed.")


def candidates(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build or rebuild the lake's table of one row per candidate and month."""
    print(
        f"{store_candidate_months(_open_workspace(spark, args), args.months).count()} rows stored"
    )


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Summarise the lake for a month and write the tables behind every chart."""
    for table in write_report(
        _open_workspace(spark, args),
        Month(args.year, args.month),
        args.output,
        args.blocked,
    ):
        print(f"{args.output}/{table}")


def summary(spark: SparkSession, args: argparse.Namespace) -> None:
    """Summarise any stored datasets by the windows, groups, filters and lookups that a file of requests names."""
    _write_requested(spark, args, SummaryRequest)


def chart(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the table behind each chart that a file of requests describes."""
    _write_requested(spark, args, ChartRequest)


def erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase a list of candidates from every layer of the lake, rewriting only the days that hold them."""
    days = erase_from_lake(
        _open_workspace(spark, args).lake, spark.read.parquet(args.candidates)
    )
    lost = F.sum(F.col("rows_before") - F.col("rows_after"))
    totals = days.groupBy("layer", "dataset").agg(
        F.count_if("changed"), lost, F.sum("blanked_entries")
    )
    for layer, name, changed, rows, entries in sorted(totals.collect()):
        print(
            f"{layer}/{name}: {changed} days rewritten, {rows} rows and {entries} list entries erased"
        )


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the small files of a range of days, in the named datasets or, as request_logs, in the landed log."""
    data = _open_workspace(spark, args)
    days = Days.between(args.first, args.last)
    in_lake = resolve_datasets(name for name in args.datasets if name != "request_logs")
    stored = [(data.lake, dataset) for dataset in in_lake]
    if "request_logs" in args.datasets:
        stored.append((Lake(spark, args.sources), LANDED_LOG))
    print(
        *(
            compact_days(lake, dataset, days, args.rows_per_file)
            for lake, dataset in stored
        ),
        sep="\n",
    )


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate JSON-lines log files and land them in the source folder, setting bad records aside."""
    counts = land_log_files(spark, args.files, args.sources, args.delivery)
    for verdict, records in sorted(
        counts.groupBy("verdict").sum("row_count").collect()
    ):
        print(f"{verdict}: {records}")


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in <feeds>/<source table>."""
    data = _open_workspace(spark, args)
    folder = f"{args.lake}/live/{args.job}"

    def feed(table: str) -> DataFrame:
        return read_feed(spark, table, f"{args.feeds}/{table}")

    if args.job == "applies":
        job = applications.start_applies_enrichment(
            feed("applies_src"), data.sources, data.lake, folder, args.every
        )
    elif args.job == "contact-matches":
        job = applications.start_contact_matching(
            feed("applies_src"), feed("contacts_src"), folder, args.every
        )
    else:
        job = LOG_STREAMS[args.job](
            feed("request_logs"), folder, args.every, data.settings.log
        )
    job.awaitTermination()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one query, and show its first rows or write all of them to a new Parquet folder."""
    chosen = find_queries()[args.name]
    given = {
        name: value
        for name, value in {"lake_dir": args.lake, "month": args.month}.items()
        if value
    }
    if unknown := [name for name in given if not takes(chosen, name)]:
        raise SystemExit(f"{args.name} takes no {' or '.join(unknown)}.")
    if takes(chosen, "year") and args.month:
        given |= {"year": args.month.year, "month": args.month.month}
    result = chosen(spark, args.sources, **given)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="vagalake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *option_groups: Callable, **details
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__, **details
        )
        added.add_argument(
            "--sources", required=True, help="the folder of the source tables"
        )
        added.set_defaults(run=run)
        for add_options in option_groups:
            add_options(added)
        return added

    options = command(refresh, _lake_options, _month_options)
    options.add_argument(
        "--overwrite", action="store_true", help="write stored days again"
    )

    options = command(reload, _lake_options, _range_options)
    options.add_argument(
        "--overwrite", action=argparse.BooleanOptionalAction, default=True
    )

    command(repair, _lake_options, _range_options).set_defaults(
        datasets=[str(dataset) for dataset in RECIPES]
    )

    options = command(status, _lake_options, _range_options)
    options.add_argument(
        "--stale",
        action="store_true",
        help="also compare the stored days with their inputs",
    )

    options = command(check, _lake_options, _month_options)
    options.add_argument("--output", required=True, help="the folder of the findings")
    options.add_argument(
        "--columns",
        nargs="+",
        default=[],
        metavar="DATASET.COLUMN",
        help="as applies.subscription",
    )
    options.add_argument("--shift-limit", type=float, default=SHIFT_LIMIT)

    options = command(candidates, _lake_options)
    options.add_argument(
        "--months",
        type=Month.parse,
        nargs="+",
        help="as 2024-03; without it, all months",
    )

    options = command(report, _lake_options, _month_options)
    options.add_argument(
        "--output", required=True, help="the folder of the report's tables"
    )
    options.add_argument(
        "--blocked", type=int, nargs="*", default=BLOCKED_EMPLOYERS, metavar="EMP_ID"
    )

    for run in (summary, chart):
        options = command(run, _lake_options)
        options.add_argument(
            "--requests",
            type=Path,
            required=True,
            help="a JSON file with a list of requests",
        )
        options.add_argument(
            "--output", required=True, help="the folder that gets one table per request"
        )

    options = command(erase, _lake_options)
    options.add_argument(
        "--candidates", required=True, help="a Parquet table with the column usr_id"
    )

    options = command(compact, _lake_options, _range_options)
    options.add_argument("--rows-per-file", type=int, default=ROWS_PER_FILE)

    options = command(ingest)
    options.add_argument(
        "--files", required=True, help="a folder or glob of JSON-lines files"
    )
    options.add_argument(
        "--delivery", required=True, help="a name that no other delivery has"
    )

    options = command(stream, _lake_options)
    options.add_argument("job", choices=["applies", "contact-matches", *LOG_STREAMS])
    options.add_argument(
        "--feeds", required=True, help="the folder in which new files arrive"
    )
    options.add_argument(
        "--every",
        help="an interval such as '1 minute'; without it the job stops once caught up",
    )

    purposes = {
        name: inspect.getdoc(found).splitlines()[0]
        for name, found in sorted(find_queries().items())
    }
    listing = "queries:\n" + "\n".join(
        f"  {name}: {purpose}" for name, purpose in purposes.items()
    )
    options = command(
        query, epilog=listing, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    options.add_argument(
        "name", choices=purposes, metavar="name", help="one of the queries below"
    )
    options.add_argument(
        "--lake",
        help="read datasets from this lake instead of deriving them from the sources",
    )
    options.add_argument(
        "--month", type=Month.parse, help="the report month, as 2024-03"
    )
    options.add_argument("--output", help="a new folder for the result")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)


def _lake_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--lake", required=True, help="the lake's root folder")
    parser.add_argument(
        "--settings", type=Path, help="a JSON file with the fields of LoadSettings"
    )


def _month_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--year", type=int, required=True)
    parser.add_argument(
        "--month", type=int, required=True, choices=range(1, 13), metavar="1..12"
    )


def _range_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--from",
        dest="first",
        type=date.fromisoformat,
        required=True,
        help="as 2023-10-01",
    )
    parser.add_argument(
        "--to",
        dest="last",
        type=date.fromisoformat,
        required=True,
        help="the last day, included",
    )
    parser.add_argument(
        "--datasets",
        nargs="+",
        default=DEFAULT_RELOAD_DATASETS,
        help="as applies or raw/applies",
    )


def _write_requested(
    spark: SparkSession,
    args: argparse.Namespace,
    kind: type[SummaryRequest | ChartRequest],
) -> None:
    wanted = kind.all_from_json(args.requests.read_text(encoding="utf-8"))
    for name in write_requested_tables(
        _open_workspace(spark, args), wanted, args.output
    ):
        print(f"{args.output}/{name}")


def _open_workspace(spark: SparkSession, args: argparse.Namespace) -> Workspace:
    settings = (
        LoadSettings.from_json(args.settings.read_text(encoding="utf-8"))
        if args.settings
        else DEFAULT_SETTINGS
    )
    return Workspace.open(spark, args.sources, args.lake, settings)
