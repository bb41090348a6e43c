"""Command-line interface for routine warehouse jobs.

The exit code is 1 if a job fails, and 3 if a check fails or a batch is rejected.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from starmart import catalog
from starmart.model import ORDER_FEED, PRODUCT_NOTES
from starmart.operators.constraints import ConstraintError
from starmart.plans.facts import (
    apply_corrections,
    load_ready_lines,
    release_pending_lines,
)
from starmart.plans.orders import (
    load_dimensions,
    load_new_batches,
    load_order_exports,
    load_orders,
)
from starmart.plans.recommendations import load_note_exports, load_recommendations
from starmart.plans.strict import (
    load_order_exports_strictly,
    load_orders_strictly,
    load_recommendations_strictly,
)
from starmart.plans.upkeep import TARGET_FILE_BYTES, CompactionError, compact, copy_star
from starmart.plans.withdrawal import rollback_batch
from starmart.reports.glossary import UnclearQuestion
from starmart.reports.inventory import column_inventory
from starmart.reports.lookups import BUSINESS_KEYS, Lookup, find_lines
from starmart.reports.plain_language import plain_language_question, translate
from starmart.reports.question_suite import question_suite_reconcile, run_sql
from starmart.reports.questions import COMPARISON_YEAR
from starmart.reports.restatement import restate_sales
from starmart.reports.user_suite import user_question_suite
from starmart.session import build_session
from starmart.sources.scratch import save
from starmart.sources.warehouse import ConcurrentLoadError, Warehouse
from starmart.streaming.inbox import LandingZone
from starmart.streaming.loads import follow_orders, follow_recommendations
from starmart.streaming.monitors import follow_daily_region_sales, follow_feed_lateness

_ORDER_LOADERS = {
    "merge": load_orders,
    "new-batches": load_new_batches,
    "strict": load_orders_strictly,
    "dimensions": load_dimensions,
    "fact": load_ready_lines,
    "corrections": apply_corrections,
}
_RECOMMENDATION_LOADERS = {
    "merge": load_recommendations,
    "strict": load_recommendations_strictly,
}
_STREAMS = {
    "orders": follow_orders,
    "notes": follow_recommendations,
    "daily-sales": follow_daily_region_sales,
    "lateness": follow_feed_lateness,
}
_EXPECTED_ERRORS = (
    CompactionError,
    ConcurrentLoadError,
    ConstraintError,
    FileExistsError,
    FileNotFoundError,
    PySparkException,
    UnclearQuestion,
)
# Predicates that select a result's failed rows, keyed by column name and data type.
_FAILURE_PREDICATES = {
    ("passed", "boolean"): "NOT passed",
    ("accepted", "boolean"): "NOT accepted",
    ("verdict", "string"): "verdict = 'FAIL'",
}
_MAX_DISPLAY_ROWS = 100


def _get_spark() -> SparkSession:
    return SparkSession.getActiveSession() or build_session(
        settings={"spark.log.level": "ERROR"}
    )


def _create(args: argparse.Namespace) -> object:
    """Create the star schema tables, optionally copying data from another warehouse."""
    warehouse = Warehouse.create(_get_spark(), args.warehouse)
    if args.copy_from:
        copy_star(Warehouse.open(_get_spark(), args.copy_from), warehouse)
    return column_inventory(warehouse)


def _load_csv(args: argparse.Namespace) -> object:
    """Load order exports from a CSV file, a directory of CSV files, or a Parquet archive."""
    loader = load_order_exports_strictly if args.strict else load_order_exports
    return loader(_get_spark(), args.input, args.warehouse, not args.single_line)


def _load_json(args: argparse.Namespace) -> object:
    """Load product documents from a JSON file, a directory of JSON files, or a Parquet archive."""
    return load_note_exports(
        _get_spark(), args.input, args.warehouse, args.load_date, args.lines
    )


def _load_feed(args: argparse.Namespace) -> object:
    """Load batches of order lines from Parquet."""
    feed_df = _get_spark().read.schema(ORDER_FEED.schema).parquet(args.input)
    return _ORDER_LOADERS[args.mode](
        feed_df, Warehouse.create(_get_spark(), args.warehouse)
    )


def _load_notes(args: argparse.Namespace) -> object:
    """Load batches of product documents from Parquet."""
    documents_df = _get_spark().read.schema(PRODUCT_NOTES.schema).parquet(args.input)
    return _RECOMMENDATION_LOADERS[args.mode](
        documents_df, Warehouse.open(_get_spark(), args.warehouse)
    )


def _release(args: argparse.Namespace) -> object:
    """Load pending order lines whose late-arriving dimension rows are now available."""
    return release_pending_lines(Warehouse.open(_get_spark(), args.warehouse))


def _withdraw(args: argparse.Namespace) -> object:
    """Roll back one batch of a loaded feed, given the warehouse state from before the feed."""
    feed_df = _get_spark().read.schema(ORDER_FEED.schema).parquet(args.input)
    original, warehouse = (
        Warehouse.open(_get_spark(), path) for path in (args.original, args.warehouse)
    )
    rollback_batch(feed_df, args.batch_date, original, warehouse)
    return f"The batch of {args.batch_date} is withdrawn."


def _compact(args: argparse.Namespace) -> object:
    """Compact the small files left by loads into fewer, clustered files."""
    warehouse = Warehouse.open(_get_spark(), args.warehouse)
    compact(warehouse, args.years, args.file_bytes)
    return "\n".join(["Folders that are no longer in use:", *warehouse.retired_paths()])


def _follow(args: argparse.Namespace) -> object:
    """Stream Parquet files from a landing directory."""
    landing_zone = LandingZone(args.input, args.every)
    warehouse = Warehouse.create(_get_spark(), args.warehouse)
    _STREAMS[args.stream](landing_zone, warehouse).awaitTermination()
    return "The inbox is worked off."


def _questions(args: argparse.Namespace) -> object:
    """Save and reconcile the answers to the standard business questions."""
    return question_suite_reconcile(
        _get_spark(), args.warehouse, args.answers, args.year
    )


def _sql(args: argparse.Namespace) -> object:
    """Run Spark SQL against the warehouse tables."""
    return run_sql(_get_spark(), args.warehouse, args.text)


def _ask(args: argparse.Namespace) -> object:
    """Answer a question in plain English."""
    if args.show_sql:
        return translate(Warehouse.open(_get_spark(), args.warehouse), args.text)
    return plain_language_question(_get_spark(), args.warehouse, args.text)


def _suite(args: argparse.Namespace) -> object:
    """Run and validate user-defined questions, saving the SQL, result and verdict of each."""
    return user_question_suite(_get_spark(), args.warehouse, args.suite, args.answers)


def _find(args: argparse.Namespace) -> object:
    """Look up the order lines of a customer, product, location or order by its business key."""
    return find_lines(_get_spark(), args.warehouse, [Lookup(args.kind, args.key)]).drop(
        "request_no"
    )


def _restate(args: argparse.Namespace) -> object:
    """Explain sales differences between the warehouse states before and after a load."""
    return restate_sales(
        *(Warehouse.open(_get_spark(), path) for path in (args.before, args.after))
    )


def _run(args: argparse.Namespace) -> object:
    """Run a report, check, model or dry-run load by name."""
    return catalog.discover_jobs()[args.job](_get_spark(), args.source)


def _list(_: argparse.Namespace) -> object:
    """List the jobs available to `run`."""
    summaries = {
        name: inspect.getdoc(job).split("\n")[0]
        for name, job in catalog.discover_jobs().items()
    }
    return "\n".join(f"{name:32}{summary}" for name, summary in summaries.items())


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__)
    parser.add_argument(
        "--output", help="also write a resulting table to this new folder"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *arguments: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument)
        return subparser

    create = add_command("create", _create, "warehouse")
    create.add_argument("--copy-from", help="a star to copy the rows of")
    load_csv = add_command("load-csv", _load_csv, "warehouse", "input")
    load_csv.add_argument(
        "--single-line",
        action="store_true",
        help="no cell has a line break, so files can be split",
    )
    load_csv.add_argument(
        "--strict", action="store_true", help="load nothing if a line is bad"
    )
    load_json = add_command("load-json", _load_json, "warehouse", "input")
    load_json.add_argument(
        "--load-date", type=date.fromisoformat, help="YYYY-MM-DD; else today"
    )
    load_json.add_argument(
        "--lines", action="store_true", help="files have one document per line"
    )
    load_feed = add_command("load-feed", _load_feed, "warehouse", "input")
    load_feed.add_argument("--mode", choices=_ORDER_LOADERS, default="merge")
    load_notes = add_command("load-notes", _load_notes, "warehouse", "input")
    load_notes.add_argument("--mode", choices=_RECOMMENDATION_LOADERS, default="merge")
    add_command("release", _release, "warehouse")
    compaction = add_command("compact", _compact, "warehouse")
    compaction.add_argument(
        "--years", type=int, nargs="+", help="else all that are scattered"
    )
    compaction.add_argument(
        "--file-bytes", type=int, default=TARGET_FILE_BYTES, help="the size to reach"
    )
    withdraw = add_command("withdraw", _withdraw, "warehouse", "input", "original")
    withdraw.add_argument("batch_date", type=date.fromisoformat)
    follow = add_command("follow", _follow, "warehouse", "input")
    follow.add_argument("stream", choices=_STREAMS)
    follow.add_argument(
        "--every", help="keep running at an interval such as '5 minutes'"
    )
    questions = add_command("questions", _questions, "warehouse", "answers")
    questions.add_argument(
        "--year", type=int, default=COMPARISON_YEAR, help="for placed and shipped"
    )
    add_command("sql", _sql, "warehouse", "text")
    ask = add_command("ask", _ask, "warehouse", "text")
    ask.add_argument(
        "--show-sql", action="store_true", help="print the SQL instead of running it"
    )
    add_command("suite", _suite, "warehouse", "suite", "answers")
    find = add_command("find", _find, "warehouse")
    find.add_argument("kind", choices=BUSINESS_KEYS)
    find.add_argument(
        "key", nargs="+", help="a product has ID and name, a place postal code and city"
    )
    add_command("restate", _restate, "before", "after")
    add_command("run", _run, "source").add_argument(
        "job", choices=catalog.discover_jobs(), metavar="job"
    )
    add_command("list", _list)
    return parser


def _report(result: object, output_dir: str | None) -> int:
    """Print a result and return the corresponding exit code."""
    if not isinstance(result, DataFrame):
        print(result)
        return 0
    failure_predicates = [
        predicate
        for column, predicate in _FAILURE_PREDICATES.items()
        if column in result.dtypes
    ]
    result_df = save(result, output_dir) if output_dir or failure_predicates else result
    result_df.show(_MAX_DISPLAY_ROWS, truncate=False)
    return (
        0
        if all(
            result_df.filter(predicate).isEmpty() for predicate in failure_predicates
        )
        else 3
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    try:
        return _report(args.run(args), args.output)
    except _EXPECTED_ERRORS as error:
        print(f"starmart: {error}", file=sys.stderr)
        return 1
