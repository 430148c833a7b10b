"""Load, check, export and analyse an admissions warehouse."""

import argparse
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from intakehouse import schemas
from intakehouse.jobs import (
    exports,
    gates,
    increments,
    late_files,
    purges,
    quality,
    repairs,
    restores,
    transforms,
)
from intakehouse.jobs.attempts import attempt_load
from intakehouse.jobs.landing import RejectedFilesError, land_new_files, read_extracts
from intakehouse.jobs.loads import load
from intakehouse.operators.rules import RuleViolationError, raise_on_failure
from intakehouse.operators.staging import UnreadableRowsError
from intakehouse.queries.inputs import attach_all
from intakehouse.reports.catalogue import REPORTS, TABLES, run_sql
from intakehouse.session import build_session
from intakehouse.sources.scratch import materialize
from intakehouse.sources.warehouse import Warehouse
from intakehouse.streaming import dimensions, landing, mart, preferences

log = logging.getLogger(__name__)

# Maps each repair to its function and the tables whose constraints are verified afterwards.
REPAIRS = {
    "mend-timeline": (repairs.mend_applicant_timeline, [schemas.DIM_APPLICANT]),
    "rekey-fact": (
        repairs.rekey_fact,
        [schemas.FACT_PREFERENCE, *schemas.FACT_PREFERENCE.parents],
    ),
    "recover-rejects": (repairs.recover_rejects, [schemas.DIM_QUALIFICATION]),
    "replay-applicants": (repairs.replay_applicants, []),
    "backfill-applicants": (repairs.backfill_applicants, []),
    "rebuild-mart": (transforms.rebuild_mart, []),
}
QUALITY_GATES = {
    "readable": (gates.stage_readable_loads, "load_ok"),
    "constraints": (gates.load_within_constraints, "written"),
}
STREAMING_JOBS = {
    "csv-extracts": landing.watch_csv_extracts,
    "archived-extracts": landing.watch_archived_extracts,
    "applicant-history": dimensions.maintain_applicant_history,
    "qualifications": dimensions.route_qualifications,
    "fact": preferences.maintain_fact,
    "weekly-offers": preferences.count_weekly_offers,
    "preference-quality": preferences.log_preference_quality,
    "mart": mart.maintain_mart,
}

DATA_ERRORS = (
    RejectedFilesError,
    UnreadableRowsError,
    RuleViolationError,
    restores.CorruptExportError,
)

Options = argparse.Namespace


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. Return exit code 1 for data errors and 2 for invalid arguments."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("intakehouse").setLevel(logging.INFO)
    spark = spark or build_session(dict(options.conf))
    try:
        if not options.may_create and not Warehouse(spark, options.warehouse).release:
            raise FileNotFoundError(f"{options.warehouse} holds no warehouse")
        options.command(spark, options)
    except DATA_ERRORS as error:
        log.error("%s", error)
        return 1
    except (FileExistsError, FileNotFoundError, AnalysisException) as error:
        # Log only the first line, because Spark appends the whole query plan to its message.
        log.error("%s", str(error).strip().partition("\n")[0])
        return 2
    return 0


@contextmanager
def _publish_on_success(
    spark: SparkSession, options: Options, new: bool = False
) -> Iterator[Warehouse]:
    """Yield the warehouse, and publish it if the block exits without an error."""
    warehouse = Warehouse(spark, options.warehouse)
    if new and warehouse.release:
        raise FileExistsError(f"{options.warehouse} already holds a warehouse")
    yield warehouse
    warehouse.publish()


def _read_extracts(warehouse: Warehouse, options: Options) -> DataFrame:
    return read_extracts(
        warehouse, options.extracts, options.load_ts, dict(options.entity)
    )


def _land(spark: SparkSession, options: Options) -> None:
    """Land new extracts in the raw logs, for a later refresh or gate."""
    with _publish_on_success(spark, options) as warehouse:
        land_new_files(warehouse, _read_extracts(warehouse, options), options.strict)


def _load(spark: SparkSession, options: Options) -> None:
    """Land new extracts and refresh the warehouse, finishing a stopped run first."""
    load(
        _read_extracts(Warehouse(spark, options.warehouse), options),
        options.warehouse,
        run_per_delivery=options.run_per_delivery,
        strict=options.strict,
        stop_after=options.stop_after,
    )


def _attempt_load(spark: SparkSession, options: Options) -> None:
    """For schedulers: land the valid files, then refresh, or fail if any file was rejected."""
    attempt_load(
        spark,
        options.extracts,
        options.warehouse,
        options.load_ts,
        dict(options.entity),
    )


def _run_checks(spark: SparkSession, options: Options) -> None:
    """Run and log the thirteen data quality checks, and fail if an error-level check fails."""
    with _publish_on_success(spark, options) as warehouse:
        report = quality.run_checks(warehouse)
    report.orderBy("suite", "check_name").show(truncate=False)
    raise_on_failure(report)


def _export(spark: SparkSession, options: Options) -> None:
    """Export the warehouse tables and the mart as CSV."""
    warehouse = Warehouse(spark, options.warehouse)
    log.info(
        "exported to %s",
        exports.export(warehouse, options.exports, options.single_file),
    )


def _run(spark: SparkSession, options: Options) -> None:
    """Load, export and check. The export is written even if the checks fail."""
    for command in (_load, _export, _run_checks):
        command(spark, options)


def _reconcile(spark: SparkSession, options: Options) -> None:
    """Compare an export with the warehouse, and fail if a table differs."""
    _require_passed(
        exports.reconcile(Warehouse(spark, options.warehouse), options.exports),
        "identical",
    )


def _bootstrap(spark: SparkSession, options: Options) -> None:
    """Bootstrap a warehouse from the raw logs and stored tables of a data folder."""
    with _publish_on_success(spark, options, new=True) as warehouse:
        attach_all(warehouse, options.data)
        if not options.unverified:
            transforms.verify(warehouse, schemas.WAREHOUSE_TABLES)
        transforms.run_concurrently(
            warehouse, restores.log_inherited_facts, transforms.rebuild_mart
        )


def _restore(spark: SparkSession, options: Options) -> None:
    """Create a warehouse from a CSV export, or from the latest valid export in an archive."""
    with _publish_on_success(spark, options, new=True) as warehouse:
        if not options.export.rstrip("/").endswith(".parquet"):
            restores.restore(warehouse, options.export)
        elif not restores.recover(
            warehouse, restores.EXPORT_ARCHIVE.scan(spark, options.export)
        ):
            raise restores.CorruptExportError(f"{options.export} holds no sound export")


def _merge_arrivals(spark: SparkSession, options: Options) -> None:
    """Merge all preference files announced so far, even late arrivals, and rebuild the mart."""
    with _publish_on_success(spark, options) as warehouse:
        notifications = late_files.ARRIVAL_NOTIFICATIONS.scan(
            spark, options.announcements
        )
        files = late_files.get_file_arrivals(
            warehouse.read(schemas.RAW_PREFERENCES), notifications
        )
        late_files.merge_arrived_files(warehouse, files, warehouse.run_ts)
        transforms.run_concurrently(
            warehouse, transforms.rebuild_mart, transforms.verify
        )


def _purge(spark: SparkSession, options: Options) -> None:
    """Write a new warehouse without the applicants who last applied before a year."""
    purged = purges.purge(
        Warehouse(spark, options.warehouse), options.target, options.before
    )
    purged.read(purges.PURGE_LOG).show(truncate=False)


def _refresh(spark: SparkSession, options: Options) -> None:
    """Bring the warehouse up to date with its raw logs."""
    with _publish_on_success(spark, options) as warehouse:
        if options.incremental:
            increments.refresh_incrementally(warehouse)
        else:
            transforms.refresh(warehouse, options.strict)


def _run_gate(spark: SparkSession, options: Options) -> None:
    """Write only data that passes an all-or-nothing quality gate, and fail if any was rejected."""
    gate, passed_column = QUALITY_GATES[options.gate]
    with _publish_on_success(spark, options) as warehouse:
        results = gate(warehouse)
    _require_passed(results, passed_column)


def _require_passed(results: DataFrame, passed_column: str) -> None:
    """Show the first rows where ``passed_column`` is false, and raise if there are any."""
    failed = materialize(results.filter(~results[passed_column]))
    if count := failed.count():
        failed.show(truncate=False)
        raise RuleViolationError(f"{passed_column} is false {count} time(s)")


def _repair(spark: SparkSession, options: Options) -> None:
    """Apply the repairs in the given order, and publish them together."""
    with _publish_on_success(spark, options) as warehouse:
        tables_to_verify = set()
        for repair, tables in map(REPAIRS.get, options.repairs):
            repair(warehouse)
            tables_to_verify.update(tables)
        if tables_to_verify:
            transforms.verify(warehouse, tables_to_verify)


def _stream(spark: SparkSession, options: Options) -> None:
    """Run a streaming job on the files that arrive in a folder."""
    STREAMING_JOBS[options.job](
        spark, options.inbox, options.warehouse, options.every
    ).awaitTermination()


def _report(spark: SparkSession, options: Options) -> None:
    """Show or write a report."""
    _write_or_show(
        REPORTS[options.name](Warehouse(spark, options.warehouse)), options.output
    )


def _sql(spark: SparkSession, options: Options) -> None:
    """Show or write the result of a Spark SQL query over the warehouse's tables."""
    _write_or_show(
        run_sql(Warehouse(spark, options.warehouse), options.statement), options.output
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _list_unused_folders(spark: SparkSession, options: Options) -> None:
    """List the data folders that only earlier releases need."""
    for folder in Warehouse(spark, options.warehouse).unused_folders():
        print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="intakehouse", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=lambda setting: setting.partition("=")[::2],
        metavar="NAME=VALUE",
        help="a Spark setting; may be repeated",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        command: Callable[[SparkSession, Options], None],
        may_create: bool = False,
    ):
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command, may_create=may_create)
        subparser.add_argument("warehouse", help="the warehouse folder")
        return subparser

    _add_load_options(add_command("load", _load, may_create=True))
    _add_extract_options(add_command("attempt", _attempt_load, may_create=True))
    add_command("check", _run_checks)
    _add_export_options(add_command("export", _export))
    run = add_command("run", _run, may_create=True)
    _add_load_options(run)
    _add_export_options(run)
    add_command("reconcile", _reconcile).add_argument(
        "exports", help="the export's folder"
    )

    adopt = add_command("adopt", _bootstrap, may_create=True)
    adopt.add_argument("data", help="a folder of raw_ and stored_ Parquet tables")
    adopt.add_argument(
        "--unverified", action="store_true", help="take broken keys, to repair them"
    )
    restore = add_command("restore", _restore, may_create=True)
    restore.add_argument(
        "export", help="a folder of <table>.csv or <table>/, or an archive"
    )
    purge = add_command("purge", _purge)
    purge.add_argument("target", help="the folder for the new warehouse")
    purge.add_argument(
        "--before", type=int, required=True, help="the first year that is retained"
    )

    land = add_command("land", _land, may_create=True)
    _add_extract_options(land)
    land.add_argument("--strict", action="store_true", help="fail on a refused file")
    arrivals = add_command("merge-arrivals", _merge_arrivals)
    arrivals.add_argument(
        "announcements", help="Parquet rows of source_file and arrived_ts"
    )
    add_command("gate", _run_gate).add_argument("gate", choices=QUALITY_GATES)
    refresh_modes = add_command("refresh", _refresh).add_mutually_exclusive_group()
    refresh_modes.add_argument(
        "--strict", action="store_true", help="fail on an unreadable value"
    )
    refresh_modes.add_argument(
        "--incremental",
        action="store_true",
        help="keep the facts and log the mart's changes",
    )
    add_command("repair", _repair).add_argument("repairs", nargs="+", choices=REPAIRS)

    stream = add_command("stream", _stream, may_create=True)
    stream.add_argument("job", choices=STREAMING_JOBS)
    stream.add_argument("inbox", help="the folder to watch")
    stream.add_argument(
        "--every", help='keep running, with a batch every "5 minutes" or so'
    )

    report = add_command("report", _report)
    report.add_argument(
        "name", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )
    sql = add_command("sql", _sql)
    sql.add_argument(
        "statement", help="over " + ", ".join(table.name for table in TABLES)
    )
    for query_parser in (report, sql):
        query_parser.add_argument(
            "--output", help="a new Parquet folder; else the first rows are shown"
        )
    add_command("unused", _list_unused_folders)
    return parser


def _add_extract_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "extracts", help="a folder of CSV files, or a .parquet archive of them"
    )
    parser.add_argument(
        "--load-ts",
        type=datetime.fromisoformat,
        help="the load time, in place of the files' own",
    )
    parser.add_argument(
        "--entity",
        action="append",
        default=[],
        type=lambda mapping: mapping.rpartition("=")[::2],
        metavar="PATTERN=ENTITY",
        help="what files hold, as in '2026_app*.csv=applicants'; may be repeated",
    )


def _add_load_options(parser: argparse.ArgumentParser) -> None:
    _add_extract_options(parser)
    parser.add_argument(
        "--run-per-delivery",
        action="store_true",
        help="make one run for each load time",
    )
    parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on a refused file or an unreadable value",
    )
    parser.add_argument(
        "--stop-after",
        choices=transforms.REFRESH_STEPS,
        help="leave the rest to the next load",
    )


def _add_export_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "exports", help="the export's folder; an earlier export is replaced"
    )
    parser.add_argument(
        "--single-file",
        action="store_true",
        help="one file per table, for small warehouses",
    )
