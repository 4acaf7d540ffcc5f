"""Command-line interface. Run `python -m seamark <command> ...`, or pass this file to `spark-submit`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from seamark.domain.audit_log import read_log
from seamark.domain.requests import read_requests
from seamark.domain.store import read_store
from seamark.operators.shape import row_counts
from seamark.plans.audit import activity, checks, replay
from seamark.plans.edits import edit_log
from seamark.plans.flat import load, merge, normalize, repairs, validate
from seamark.plans.insights import incidents, predictions, wording
from seamark.plans.landing import daily_load, ingest, records
from seamark.plans.landing.files import read_landed
from seamark.plans.quality import consistency, integrity, profile
from seamark.plans.reports import analysis, dashboard, export
from seamark.plans.warehouse.load import load_warehouse
from seamark.session import build_session
from seamark.sources.database import URL_SETTING, Database
from seamark.sources.tables import write_table
from seamark.streaming import changes, deliveries, links

_REPORT_MODULES = (
    profile,
    integrity,
    consistency,
    dashboard,
    analysis,
    activity,
    checks,
    replay,
    incidents,
    predictions,
    wording,
)


def _is_report_query(member: object) -> bool:
    """Return whether `member` is a function whose first two parameters are `spark` and `data_dir`."""
    return inspect.isfunction(member) and list(inspect.signature(member).parameters)[
        :2
    ] == ["spark", "data_dir"]


REPORTS = {
    name: query
    for module in _REPORT_MODULES
    for name, query in inspect.getmembers(module, _is_report_query)
}

STREAMS = {
    "vessel-files": deliveries.LandedVessels,
    "people": deliveries.ValidatedPeople,
    "operations": deliveries.UniqueOperations,
    "links": links.LinkedPeople,
    "dimensions": links.VesselDimensions,
    "edits": changes.EditedOperations,
    "replica": changes.AuditReplica,
    "dashboard": changes.LiveDashboard,
    "hourly": changes.HourlyChanges,
}

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("seamark").setLevel(logging.INFO)
    options.run(build_session(), options).show(_MAX_DISPLAY_ROWS, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="seamark", description="Clean, load, edit and audit sea-rescue records."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        usage: str,
        help_text: str,
        handler: Callable[[SparkSession, argparse.Namespace], DataFrame],
    ):
        name, *arg_names = usage.split()
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_CLI_ARGUMENTS.get(arg_name, {}))

    add_command(
        "ingest landing_dir raw_dir",
        "put each day's download of each source in the raw area",
        lambda spark, o: ingest.ingest(read_landed(spark, o.landing_dir), o.raw_dir),
    )
    add_command(
        "load-days raw_dir store_dir",
        "load the days of the raw area that the store does not have yet",
        lambda spark, o: row_counts(
            spark, daily_load.DailyLoad(spark, o.raw_dir, o.store_dir).catch_up()
        ),
    )
    add_command(
        "convert landing_dir output_dir",
        "convert all landed CSV files to Parquet",
        lambda spark, o: records.convert_to_parquet(
            read_landed(spark, o.landing_dir), o.output_dir
        ),
    )
    add_command(
        "normalize delivery_dir output_dir",
        "write a delivery as CSV with all text cleaned",
        lambda spark, o: row_counts(
            spark, normalize.normalize(spark, o.delivery_dir, o.output_dir)
        ),
    )
    add_command(
        "validate delivery_dir output_dir",
        "split a delivery into valid and rejected lines",
        lambda spark, o: validate.validate(spark, o.delivery_dir, o.output_dir),
    )
    add_command(
        "validate-csv delivery_dir output_dir",
        "write validated lines, rejected lines and reasons as CSV, to be loaded or repaired",
        lambda spark, o: validate.validate_to_csv(spark, o.delivery_dir, o.output_dir),
    )
    add_command(
        "repair repaired_dir store_dir",
        "check repaired rejects again and add the valid ones to the store",
        _run_repair,
    )
    add_command(
        "load delivery_dir store_dir --run-id",
        "validate a delivery and replace the store's tables with it",
        lambda spark, o: row_counts(
            spark, load.load_store(spark, o.delivery_dir, o.store_dir, o.run_id).tables
        ),
    )
    add_command(
        "sample delivery_dir store_dir",
        "load a small demonstration store",
        lambda spark, o: load.load_sample(spark, o.delivery_dir, o.store_dir)
        .groupBy("source_name")
        .count(),
    )
    add_command(
        "merge delivery_dir store_dir new_store_dir --run-id",
        "write a new store in which a delivery's operations replace or join the stored ones",
        _run_merge,
    )
    add_command(
        "warehouse delivery_dir warehouse_dir",
        "append a delivery to the star schema; sending it again adds nothing",
        lambda spark, o: load_warehouse(spark, o.delivery_dir, o.warehouse_dir),
    )
    add_command(
        "edit requests_dir store_dir new_store_dir --run-id",
        "write a new store with the form requests applied",
        _run_edit,
    )
    add_command(
        "export store_dir export_dir",
        "write the store's tables and its log as CSV",
        lambda spark, o: row_counts(
            spark, export.export_csv(spark, o.store_dir, o.export_dir)
        ),
    )
    add_command(
        "publish store_dir",
        f"replace the store's tables in the database named by {URL_SETTING}",
        _run_publish,
    )
    add_command(
        "publish-log store_dir report_dir",
        "append to that database the log rows that it lacks",
        _run_publish_log,
    )
    add_command(
        "report report data_dir --output-dir",
        "run a report or check on a delivery or a store",
        _run_report,
    )
    add_command(
        "stream stream input_dir output_dir --every",
        "keep tables current as files arrive",
        _run_stream,
    )
    return parser


_CLI_ARGUMENTS = {
    "report": {
        "choices": sorted(REPORTS),
        "metavar": "report",
        "help": "one of: %(choices)s",
    },
    "stream": {"choices": STREAMS},
    "--run-id": {"help": "a name for this run; give it again to resume after a stop"},
    "--output-dir": {
        "help": "write the whole result there, as a table named after the report"
    },
    "--every": {
        "help": "keep running with this time between batches, such as '1 minute'; else stop once caught up"
    },
}


def _run_merge(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    tables = merge.merge_store(
        spark,
        options.delivery_dir,
        options.store_dir,
        options.new_store_dir,
        options.run_id,
    )
    return row_counts(spark, tables)


def _run_edit(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    requests = read_requests(spark, options.requests_dir)
    result = edit_log.apply_requests(
        requests, options.store_dir, options.new_store_dir, options.run_id
    )
    return result.outcomes.groupBy("edit_type", "outcome").count()


def _run_publish(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    database = Database(spark, spark.conf.get(URL_SETTING, None))
    return export.publish(read_store(spark, options.store_dir), database)


def _run_publish_log(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    database = Database(spark, spark.conf.get(URL_SETTING, None))
    export.publish_log(read_log(spark, options.store_dir), database, options.report_dir)
    return export.published_log_figures(database)


def _run_repair(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    repairs.merge_repairs(spark, options.repaired_dir, options.store_dir)
    return row_counts(spark, read_store(spark, options.store_dir))


def _run_report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    result = REPORTS[options.report](spark, options.data_dir)
    return (
        write_table(result, options.output_dir, options.report)
        if options.output_dir
        else result
    )


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = STREAMS[options.stream](spark, options.input_dir, options.output_dir)
    if options.every:
        job.start(processingTime=options.every).awaitTermination()
    return job.catch_up()


if __name__ == "__main__":
    main()
