"""The command line: one subcommand for each job. The exit status is 1 if any period failed."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from hailmill import plans
from hailmill.errors import DocumentError
from hailmill.jobs import analysis, cleaning, compaction, redelivery
from hailmill.jobs.dashboard import Dashboard
from hailmill.jobs.end_to_end import STAGES, run_end_to_end
from hailmill.jobs.landing import LandingJob
from hailmill.jobs.reconciliation import publication_check
from hailmill.jobs.sync import sync_store
from hailmill.operators.deliveries import union_versions
from hailmill.operators.display import with_column_labels
from hailmill.operators.insights import SATURDAY_SUNDAY
from hailmill.operators.landing import (
    MIN_FILE_BYTES,
    audit_landing_files,
    build_partition_manifest,
)
from hailmill.operators.layouts import union_by_name
from hailmill.periods import (
    DEFAULT_DATASET,
    DEFAULT_YEARS,
    Month,
    expand_years_to_months,
)
from hailmill.session import build_session
from hailmill.sources.documents import AnalysisFolder
from hailmill.sources.inputs import read_table, stream_table
from hailmill.sources.lake import Lake
from hailmill.sources.raw_files import (
    export_monthly_files,
    list_raw_files,
    stream_part_files,
    stream_raw_files,
)
from hailmill.sources.scratch import materialise
from hailmill.streaming.distinct import DistinctTrips
from hailmill.streaming.ingest import Ingest
from hailmill.streaming.lateness import LateTrips
from hailmill.streaming.quality import QualityMonitor
from hailmill.streaming.redelivery import Redeliveries
from hailmill.streaming.spells import BusySpells
from hailmill.streaming.totals import BoroughDemand, HourlyPatterns, SlidingRevenue

Options = argparse.Namespace

_STREAM_JOBS = {
    job.name: job
    for job in (
        Ingest,
        QualityMonitor,
        HourlyPatterns,
        BoroughDemand,
        SlidingRevenue,
        DistinctTrips,
        BusySpells,
        LateTrips,
        Redeliveries,
    )
}
_PAGES = {
    "home": Dashboard.home_page,
    "overview": Dashboard.overview_page,
    "monthly": Dashboard.monthly_page,
    "hourly": Dashboard.hourly_page,
    "weekly": Dashboard.weekly_page,
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one subcommand and return its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hailmill").setLevel(logging.INFO)
    try:
        return 1 if options.command(options) else 0
    except DocumentError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1


def _seed(options: Options) -> None:
    """Split tables of raw trips into monthly files."""
    lake = _create_lake(options)
    for table in options.tables:
        months = export_monthly_files(read_table(lake.spark, options.data, table), lake)
        print(f"{table}: {len(months)} monthly files")


def _audit(options: Options) -> None:
    """List the expected files that are still to be fetched."""
    lake = _create_lake(options)
    manifest = build_partition_manifest(
        lake.spark, [lake.dataset], _get_year_range(options)
    )
    audit = audit_landing_files(
        manifest, list_raw_files(lake), options.min_bytes, options.force
    )
    _write_or_show(audit.filter("pending").orderBy("job_index"), options.output)


def _land(options: Options) -> bool:
    """Record the outcome of each expected file, batch by batch."""
    spark = _spark()
    job = LandingJob(
        spark,
        options.root,
        datasets=tuple(options.datasets or [options.dataset]),
        years=_get_year_range(options),
        batch_size=options.batch_size,
        force=options.force,
        min_bytes=options.min_bytes,
        name=options.name,
        start=options.start,
    )
    if options.prepared_listing:
        listing = read_table(spark, options.data, "landing_files")
    else:
        listing = union_by_name(
            list_raw_files(Lake(spark, options.root, name)) for name in {*job.datasets}
        )
    attempts = read_table(spark, options.data, "download_attempts")
    reports = job.run(listing, attempts, options.batches)
    print("\n".join(map(str, reports)) or "nothing left to do")
    return any(report.outcomes["failed"] for report in reports)


def _sync(options: Options) -> bool:
    """Fetch absent and undersized monthly files from the publisher's folder."""
    report = sync_store(
        _spark(),
        options.publisher,
        options.root,
        datasets=options.datasets or [options.dataset],
        years=_get_year_range(options),
        force=options.force,
        min_bytes=options.min_bytes,
    )
    _show_table(report.files.orderBy("dataset", "year", "month"))
    print(report.outcomes)
    return bool(report.outcomes["failed"])


def _clean(options: Options) -> bool:
    """Clean one month, one year or all years, and write the quality reports."""
    months = _get_selected_months(options) or expand_years_to_months(
        _chosen_year(options) or _get_year_range(options)
    )
    run = cleaning.clean_months(
        _create_lake(options),
        months,
        keep_rejected=options.keep_rejected,
        force=options.force,
    )
    _show_table(run.to_frame(_spark()))
    print(run)
    return bool(run.failed)


def _analyse(options: Options) -> bool:
    """Publish the document of one month, of one year, or of all years with the index."""
    lake = _create_lake(options)
    if months := _get_selected_months(options):
        errors = analysis.analyse_months(lake, months)
    elif years := _chosen_year(options):
        errors = analysis.analyse_years(lake, years)
    else:
        errors = analysis.analyse_all(lake, _get_year_range(options))
    return _show_errors(errors)


def _run(options: Options) -> bool:
    """Clean, analyse and show the headline figures."""
    figures, errors = run_end_to_end(
        _create_lake(options), _get_year_range(options), options.start_at
    )
    _show_table(figures)
    return _show_errors(errors)


def _redeliver(options: Options) -> None:
    """Merge files that were fetched again, and refresh the years that they change."""
    lake = _create_lake(options)
    redelivered = read_table(lake.spark, options.data, "redelivered_trips")
    months = redelivery.replace_redelivered_months(lake, redelivered)
    years = redelivery.refresh_changed_years(lake, _get_year_range(options))
    print(f"{len(months)} months replaced, {len(years)} years refreshed")


def _compact(options: Options) -> None:
    """Rewrite the fragmented months of the clean table into few files."""
    lake = _create_lake(options)
    _show_table(
        compaction.results_to_dataframe(
            lake.spark, compaction.compact(lake, options.trips_per_file)
        )
    )


def _check(options: Options) -> bool:
    """List the documents that disagree with the clean table."""
    findings = materialise(publication_check(_create_lake(options)))
    stale = findings.filter("status = 'stale'")
    _show_table(
        findings.groupBy("document", "status").count().orderBy("document", "status")
    )
    _write_or_show(stale.orderBy("year", "month"), options.output)
    return not stale.isEmpty()


def _stream(options: Options) -> bool:
    """Apply new raw files to a stream job."""
    kind = _STREAM_JOBS[options.job]
    size = options.files_per_batch
    if kind in (BoroughDemand, Redeliveries) and not options.data:
        raise SystemExit(f"{options.job} needs --data")
    lake = _create_lake(options)
    if kind is BoroughDemand:
        job = BoroughDemand(lake, zones=read_table(lake.spark, options.data, "zones"))
    else:
        job = kind(lake)
    raw = (
        stream_part_files(lake, size)
        if kind is Ingest
        else stream_raw_files(lake, size)
    )
    if kind is Redeliveries:
        raw = union_versions(
            raw, stream_table(lake.spark, options.data, "redelivered_trips", size)
        )
    if kind is Ingest:
        job.run(size)
    else:
        job.catch_up(raw)
    if options.every:
        job.follow(raw, options.every).awaitTermination()
    _write_or_show(job.result(), options.output, options.rows)
    return _show_errors(job.failures() if kind is Ingest else {})


def _dashboard(options: Options) -> None:
    """Show a page of the dashboard from the saved documents."""
    documents = (
        _create_lake(options)
        if options.root
        else AnalysisFolder(_spark(), options.documents)
    )
    dashboard = Dashboard(documents, options.year, options.weekend)
    for title, table in _PAGES[options.page](dashboard).items():
        print(title)
        _show_table(with_column_labels(table) if options.spanish else table)


def _report(options: Options) -> None:
    """Run a ready-made report over a folder of input tables."""
    _write_or_show(
        plans.reports()[options.name](_spark(), options.data),
        options.output,
        options.rows,
    )


def _reports(options: Options) -> None:
    """List the ready-made reports."""
    for name, report in plans.reports().items():
        print(f"{name}: {inspect.getdoc(report).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    lake, data, years, period, landing, output, preview = (
        argparse.ArgumentParser(add_help=False) for _ in range(7)
    )
    lake.add_argument("--root", required=True, help="path or URI of the lake")
    lake.add_argument("--dataset", default=DEFAULT_DATASET)
    data.add_argument("--data", required=True, help="folder of the input tables")
    years.add_argument("--first-year", type=int, default=DEFAULT_YEARS[0])
    years.add_argument("--last-year", type=int, default=DEFAULT_YEARS[-1])
    period.add_argument("year", type=int, nargs="?")
    period.add_argument(
        "month", type=int, nargs="?", choices=range(1, 13), metavar="month"
    )
    landing.add_argument("--min-bytes", type=int, default=MIN_FILE_BYTES)
    landing.add_argument(
        "--force", action="store_true", help="treat landed files as pending"
    )
    output.add_argument("--output", help="write all rows to this new folder as Parquet")
    preview.add_argument(
        "--rows", type=int, default=10_000, help="rows to print without --output"
    )

    parser = argparse.ArgumentParser(prog="hailmill", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        about = command.__doc__
        subparser = commands.add_parser(
            name, parents=shared, help=about, description=about
        )
        subparser.set_defaults(command=command)
        return subparser

    add(_seed, lake, data).add_argument("--tables", nargs="+", default=["raw_trips"])
    add(_audit, lake, years, landing, output)

    land = add(_land, lake, data, years, landing)
    land.add_argument("--datasets", nargs="+", help="several datasets in one pass")
    land.add_argument("--batch-size", type=int, default=LandingJob.batch_size)
    land.add_argument("--batches", type=int, help="stop after this many batches")
    land.add_argument(
        "--name", default=LandingJob.name, help="a new name starts a fresh pass"
    )
    land.add_argument(
        "--start", type=int, default=0, help="index of a fresh pass's first file"
    )
    land.add_argument(
        "--prepared-listing", action="store_true", help="go by landing_files"
    )

    sync = add(_sync, lake, years, landing)
    sync.add_argument(
        "--publisher", required=True, help="path or URI that holds raw-data"
    )
    sync.add_argument("--datasets", nargs="+", help="several datasets in one pass")

    clean = add(_clean, lake, years, period)
    clean.add_argument("--keep-rejected", action="store_true")
    clean.add_argument(
        "--force", action="store_true", help="also replace redelivered months"
    )

    add(_analyse, lake, years, period)
    add(_run, lake, years).add_argument("--start-at", choices=STAGES, default=STAGES[0])
    add(_redeliver, lake, data, years)
    add(_check, lake, output)

    compact = add(_compact, lake)
    compact.add_argument(
        "--trips-per-file", type=int, default=compaction.TRIPS_PER_FILE
    )

    stream = add(_stream, lake, output, preview)
    stream.add_argument("job", choices=_STREAM_JOBS)
    stream.add_argument(
        "--data", help="folder with the zone list or the redelivered trips"
    )
    stream.add_argument("--files-per-batch", type=int, default=5)
    stream.add_argument(
        "--every", help="keep running, with a batch every '10 minutes' or so"
    )

    dashboard = add(_dashboard)
    place = dashboard.add_mutually_exclusive_group(required=True)
    place.add_argument("--root", help="path or URI of the lake")
    place.add_argument(
        "--documents", help="any folder that holds index.json and by-year"
    )
    dashboard.add_argument("--dataset", default=DEFAULT_DATASET)
    dashboard.add_argument("page", choices=_PAGES)
    dashboard.add_argument("--year", type=int, help="by default the latest")
    dashboard.add_argument(
        "--weekend", type=int, nargs="+", default=SATURDAY_SUNDAY, metavar="DAY"
    )
    dashboard.add_argument(
        "--spanish", action="store_true", help="use the Spanish headings"
    )

    report = add(_report, data, output, preview)
    report.add_argument("name", choices=plans.reports(), metavar="name")
    add(_reports)
    return parser


def _spark() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _create_lake(options: Options) -> Lake:
    return Lake(_spark(), options.root, options.dataset)


def _get_year_range(options: Options) -> range:
    return range(options.first_year, options.last_year + 1)


def _chosen_year(options: Options) -> list[int]:
    return [options.year] if options.year else []


def _get_selected_months(options: Options) -> list[Month]:
    return [Month(options.year, options.month)] if options.month else []


def _show_table(table: DataFrame, rows: int | None = None) -> None:
    table.show(rows or table.count(), truncate=False)


def _write_or_show(
    table: DataFrame, output: str | None, rows: int | None = None
) -> None:
    if output:
        table.write.parquet(output)
    else:
        _show_table(table, rows)


def _show_errors(errors: Mapping[object, str]) -> bool:
    for period, error in errors.items():
        print(f"{period} failed: {error}", file=sys.stderr)
    return bool(errors)
