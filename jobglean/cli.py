"""Command-line interface: ``python -m jobglean --help``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from jobglean.operators import (
    adverts,
    deduplication,
    discovery,
    enrichment,
    estimates,
    history,
    learning,
    listing,
    monitoring,
    normalization,
)
from jobglean.plans import harvest, healing, vacancies
from jobglean.schemas import CAPTURES_SCHEMA, CSV_OPTIONS
from jobglean.sources import storage
from jobglean.sources.folders import next_version, list_published_folders
from jobglean.streaming import jobs as streaming_jobs

log = logging.getLogger("jobglean")

# Recommended Spark configuration. Job results do not depend on these settings.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Track accurate sizes for skewed shuffle blocks; otherwise skew goes undetected above 2,000 partitions.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Response bodies are large, so the default 4,096 rows per batch can exhaust executor memory.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # One harvest generates more classes than the default cache size of 100, so every later step would recompile them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every expression node doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_MODULES = (
    harvest,
    healing,
    vacancies,
    discovery,
    listing,
    adverts,
    enrichment,
    normalization,
    deduplication,
    storage,
    monitoring,
    history,
    estimates,
    learning,
    streaming_jobs,
)
# Registry of jobs that read a directory of input tables, keyed by name.
JOBS = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job) and not name.startswith("_")
    if list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
}

_MAX_LOGGED_REJECTED_LINES = 100


def _harvest(spark: SparkSession, args: argparse.Namespace) -> None:
    lines = discovery.read_site_file(spark, args.sites)
    rejected = discovery.site_entries(lines).filter(~F.col("is_address"))
    if rejected_count := rejected.count():
        report_dir = next_version(spark, f"{args.output}/rejected_lines")
        rejected.select("line_no", F.col("site_url").alias("line")).write.options(
            **CSV_OPTIONS
        ).csv(report_dir)
        log.warning(
            "Skipping %d line(s) that are not HTTP addresses. All are in %s; the first are:",
            rejected_count,
            report_dir,
        )
        for entry in rejected.orderBy("line_no").take(_MAX_LOGGED_REJECTED_LINES):
            log.warning("line %d: %s", entry.line_no, entry.site_url)
    sites = discovery.parse_site_list(lines)

    if args.captures_format == "store":
        captures = storage.read_capture_store(spark, args.captures)
    else:
        captures = (
            spark.read.format(args.captures_format)
            .schema(CAPTURES_SCHEMA)
            .load(args.captures)
        )

    options = {
        "enrich": args.details,
        "inspect_scripts": args.scripts,
        "vendor": args.vendor,
    }
    repairs = (
        spark.read.parquet(args.repairs) if getattr(args, "repairs", None) else None
    )
    if args.command == "track":
        store_dir = f"{args.output}/vacancies"
        vacancies.apply_crawl(sites, captures, store_dir, repairs=repairs, **options)
        open_jobs = vacancies.read_open_jobs(spark, store_dir)
        closed_jobs = vacancies.read_closed_jobs(spark, store_dir)
        print(
            f"{open_jobs.count()} current and {closed_jobs.count()} closed jobs in {store_dir}"
        )
        return
    if args.command == "harvest":
        jobs = harvest.run_harvest(
            sites, captures, args.output, seen_dir=args.seen, repairs=repairs, **options
        )
        print(
            f"{sites.count()} sites processed, {jobs.count()} unique jobs; statistics: {args.output}/site_stats"
        )
        loss_counts = sorted(
            harvest.read_losses(spark, args.output).groupBy("reason").count().collect()
        )
        print(
            "Losses:",
            ", ".join(f"{count} {reason}" for reason, count in loss_counts) or "none",
        )
    else:
        step_options = {
            "sites_per_step": args.sites_per_step,
            "max_steps": args.max_steps,
        }
        state_dir = args.state or f"{args.output}/state"
        result = harvest.run_in_steps(
            sites,
            captures,
            state_dir,
            output_dir=args.output,
            **step_options,
            **options,
        )
        print(f"{result.site_stats.count()} sites finished, {result.sites_left} left")
    print(
        "Jobs:", *(list_published_folders(spark, f"{args.output}/jobs") or ["none yet"])
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    storage.load_captures(spark, args.landed, args.store)
    stored = storage.read_capture_store(spark, args.store)
    quarantined = storage.read_capture_store(spark, args.store, [storage.QUARANTINE])
    print(
        f"{stored.count()} captures in the store, {quarantined.count()} in quarantine"
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    job = JOBS[args.job]
    options_by_flag = {
        "--output": ("output_dir", args.output),
        "--history": ("history_dir", args.history),
        "--horizon": ("horizon", args.horizon),
        "--every": ("trigger", args.every and {"processingTime": args.every}),
    }
    for flag, (parameter, value) in options_by_flag.items():
        if value and parameter not in inspect.signature(job).parameters:
            raise SystemExit(f"{args.job} takes no {flag}")

    result = job(
        spark,
        args.data,
        **{parameter: value for parameter, value in options_by_flag.values() if value},
    )
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(truncate=60)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "jobglean", description="Harvest jobs from captured career-site responses."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    bool_flag_options = {"action": argparse.BooleanOptionalAction, "default": True}
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.set_defaults(run=_harvest)
    common_parser.add_argument(
        "--sites", required=True, help="text file with one site address per line"
    )
    common_parser.add_argument(
        "--captures", required=True, help="the captured responses"
    )
    common_parser.add_argument(
        "--captures-format", choices=("parquet", "json", "store"), default="parquet"
    )
    common_parser.add_argument(
        "--output", required=True, help="folder for jobs and statistics"
    )
    common_parser.add_argument(
        "--details", help="enrich jobs from their detail pages", **bool_flag_options
    )
    common_parser.add_argument(
        "--scripts",
        help="take endpoint hints from home page scripts",
        **bool_flag_options,
    )
    common_parser.add_argument(
        "--vendor",
        default=discovery.DEFAULT_VENDOR,
        help="word that names the scripts' settings",
    )

    harvest_parser = subparsers.add_parser(
        "harvest", help="Run the full harvest.", parents=[common_parser]
    )
    harvest_parser.add_argument(
        "--seen",
        help="folder of a lasting seen set; only jobs that it lacks are published",
    )
    track_parser = subparsers.add_parser(
        "track",
        help="Update the open and closed vacancies from a crawl.",
        parents=[common_parser],
    )
    for subparser in (harvest_parser, track_parser):
        subparser.add_argument(
            "--repairs",
            help="the Parquet result of heal_changed_sites, to apply to changed sites",
        )
    resume_parser = subparsers.add_parser(
        "resume",
        help="Start or continue a harvest in durable steps.",
        parents=[common_parser],
    )
    resume_parser.add_argument(
        "--state",
        help="folder for this run's steps; by default 'state' in the output folder",
    )
    resume_parser.add_argument(
        "--sites-per-step", type=int, default=harvest.SITES_PER_STEP
    )
    resume_parser.add_argument(
        "--max-steps", type=int, help="stop after this many steps"
    )

    ingest_parser = subparsers.add_parser(
        "ingest", help="Load landed JSON Lines captures into a store."
    )
    ingest_parser.set_defaults(run=_ingest)
    ingest_parser.add_argument("--landed", required=True)
    ingest_parser.add_argument("--store", required=True)

    run_parser = subparsers.add_parser(
        "run",
        help="Run a batch or streaming job over a folder of tables.",
        epilog="\n".join(
            f"{name}\n    {inspect.getdoc(job).splitlines()[0]}"
            for name, job in JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    run_parser.set_defaults(run=_run)
    run_parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs below"
    )
    run_parser.add_argument(
        "--data", required=True, help="folder that holds the input tables"
    )
    run_parser.add_argument(
        "--output",
        help="folder in which a job keeps its output or state from call to call",
    )
    run_parser.add_argument(
        "--result",
        help="new folder for the result as Parquet; else its first rows are shown",
    )
    run_parser.add_argument(
        "--history",
        help="let a job read this CSV history of harvests instead of stats_log",
    )
    run_parser.add_argument(
        "--every", help="keep a stream running at this interval, such as '1 minute'"
    )
    run_parser.add_argument(
        "--horizon",
        help="let a stream forget state after this much fetch time, such as '12 hours'",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    args = _parser().parse_args(argv)
    spark = (
        spark
        or SparkSession.builder.appName("jobglean")
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )
    try:
        args.run(spark, args)
    except harvest.EmptySiteListError as error:
        log.error("%s", error)
        return 1
    return 0
