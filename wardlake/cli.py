"""Build a clinical data lake, check and maintain it, or run a single job."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql.functions import col

from wardlake.jobs.catalog import JOBS
from wardlake.plans.comparison import compare_lakes
from wardlake.plans.erasure import erase_patients
from wardlake.plans.lab_compaction import compact_lab_results
from wardlake.plans.lake_build import (
    ReadingRules,
    build_lake,
    build_lake_from_deliveries,
)
from wardlake.plans.outputs import Lookups
from wardlake.scaling.scratch import checkpoint
from wardlake.session import get_spark_session
from wardlake.sources.lookups import read_chapters, read_lab_limits
from wardlake.storage.lake import CONSUMPTION, RAW, REFINED, Lake
from wardlake.storage.manifest import verify_zone


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    options = _build_parser().parse_args(argv)
    return options.command(options) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("wardlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    build = subparsers.add_parser(
        "build", help="build the raw, refined and consumption zones"
    )
    build.add_argument(
        "input", help="folder with one CSV, JSON or Parquet entry per dataset"
    )
    build.add_argument("lake", help="root of the lake")
    build.add_argument(
        "--deliveries", action="store_true", help="input holds DELIVERY/NAME files"
    )
    build.add_argument(
        "--resume", action="store_true", help="keep what a stopped build finished"
    )
    build.add_argument(
        "--date-spelling",
        action="append",
        default=[],
        help="such as dd.MM.yyyy; may be repeated",
    )
    build.add_argument(
        "--schema",
        action="append",
        nargs=2,
        default=[],
        metavar=("DATASET", "COLUMNS"),
        help='types for a dataset, such as: visits "ward int, cost double"; may be repeated',
    )
    build.set_defaults(command=_build)

    verify = subparsers.add_parser(
        "verify", help="check a zone's files against its manifest"
    )
    verify.add_argument("lake", help="root of the lake")
    verify.add_argument("zone", choices=(RAW, REFINED, CONSUMPTION))
    verify.set_defaults(command=_verify)

    compact = subparsers.add_parser(
        "compact", help="merge the small files of the refined lab table"
    )
    compact.add_argument("lake", help="root of the lake")
    compact.set_defaults(command=_compact)

    compare = subparsers.add_parser(
        "compare", help="find the rows in which two builds differ"
    )
    compare.add_argument("old", help="root of the earlier lake")
    compare.add_argument("new", help="root of the later lake")
    compare.add_argument("--report", help="folder in which to keep the differing rows")
    compare.set_defaults(command=_compare)

    erase = subparsers.add_parser(
        "erase", help="erase patients from all zones of a lake"
    )
    erase.add_argument("lake", help="root of the lake")
    erase.add_argument("requests", help="Parquet table with the column patient_id")
    erase.set_defaults(command=_erase)

    for subparser in (build, erase):
        subparser.add_argument(
            "--lab-limits", required=True, help="JSON keyed by test name, or Parquet"
        )
        subparser.add_argument(
            "--chapters", help="CSV or Parquet by prefix, code or range of codes"
        )

    run = subparsers.add_parser("run", help="run one job")
    run.add_argument(
        "job", choices=JOBS, metavar="job", help="a name from the command jobs"
    )
    run.add_argument("data", help="folder with each table as NAME.parquet")
    run.add_argument("--lake", help="root of the lake, for a job that stores tables")
    run.add_argument(
        "--output", help="new folder for the result; by default its start is shown"
    )
    run.set_defaults(command=_run)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _load_lookups(options: argparse.Namespace) -> Lookups:
    spark = get_spark_session()
    chapters_df = read_chapters(spark, options.chapters) if options.chapters else None
    return Lookups(read_lab_limits(spark, options.lab_limits), chapters_df)


def _build(options: argparse.Namespace) -> None:
    build_fn = build_lake_from_deliveries if options.deliveries else build_lake
    rules = ReadingRules(options.date_spelling, dict(options.schema))
    lake = Lake(get_spark_session(), options.lake)
    build_result = build_fn(
        options.input, _load_lookups(options), lake, resume=options.resume, rules=rules
    )
    build_result.inventory().show(truncate=False)


def _verify(options: argparse.Namespace) -> int:
    status_df = verify_zone(Lake(get_spark_session(), options.lake), options.zone)
    mismatches_df = checkpoint(
        status_df.filter(col("status") != "ok").select("file_path", "status")
    )
    if count := mismatches_df.count():
        mismatches_df.show(truncate=False)
    print(f"{count} file(s) differ from the manifest")
    return int(count > 0)


def _compact(options: argparse.Namespace) -> None:
    compact_lab_results(Lake(get_spark_session(), options.lake)).show(truncate=False)


def _compare(options: argparse.Namespace) -> None:
    lakes = (
        Lake(get_spark_session(), root)
        for root in (options.old, options.new, options.report)
    )
    compare_lakes(*lakes).show(truncate=False)


def _erase(options: argparse.Namespace) -> None:
    lake = Lake(get_spark_session(), options.lake)
    requests_df = lake.spark.read.parquet(options.requests)
    erase_patients(lake, _load_lookups(options), requests_df).show(truncate=False)


def _run(options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    if options.lake and "lake_root" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{options.job} stores no table; use --output to keep its result"
        )
    job_kwargs = {"lake_root": options.lake} if options.lake else {}
    result_df = job(get_spark_session(), options.data, **job_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _list_jobs(options: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
