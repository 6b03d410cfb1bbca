"""CLI entry point: parse the arguments and run one command in a Spark session."""

import inspect
import logging
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from tillscope.analytics.classifier import DEFAULT_RUN_ID, POSITIVE_KEYWORD
from tillscope.cli.commands import COMMANDS, JDBC_SETTINGS_PREFIX
from tillscope.plans.erasure import RETENTION_DAYS
from tillscope.queries.catalog import QUERIES
from tillscope.scratch import scratch_space
from tillscope.session import build_session
from tillscope.streaming.catalog import STREAM_JOBS

# argparse settings for each command parameter. Options without a default are required.
_OPTIONS = {
    "purchases": {"help": "path or name of the purchase table"},
    "purchases_from": {
        "choices": ("parquet", "catalog", "jdbc"),
        "default": "parquet",
        "help": f"where that table is; jdbc connects with the {JDBC_SETTINGS_PREFIX}* settings",
    },
    "reviews": {"help": "review CSV file or folder"},
    "lake": {"help": "root of the lake"},
    "prefix": {"help": "folder under the lake's root"},
    "input_": {"metavar": "INPUT", "help": "CSV files to read"},
    "output": {"help": "Parquet folder to replace"},
    "export": {"help": "CSV folder to replace with the metrics"},
    "report": {"help": "Parquet folder to replace with the list of refused files"},
    "model": {"help": "Parquet table of term and weight"},
    "stop_words": {"help": "Parquet table of word"},
    "new_model": {"help": "new folder for the trained model"},
    "sentiment_model": {
        "default": None,
        "help": "trained model to use in place of the keyword",
    },
    "table": {"help": "catalog name of the table, created if it is missing"},
    "table_root": {"help": "folder that holds the table's data"},
    "data_dir": {"help": "folder of the shop's Parquet tables"},
    "load_date": {"type": date.fromisoformat, "help": "day of the load, as YYYY-MM-DD"},
    "columns": {"help": "comma-separated names of the columns to keep"},
    "purchase_store": {"help": "Parquet folder of purchase lines, rewritten in place"},
    "review_store": {"help": "Parquet folder of reviews, rewritten in place"},
    "metrics_store": {
        "help": "Parquet folder or table root of the metrics, rewritten in place"
    },
    "run_date": {"type": date.fromisoformat, "help": "day of the run, as YYYY-MM-DD"},
    "retention_days": {
        "type": int,
        "default": RETENTION_DAYS,
        "help": "days without a purchase after which a customer goes (default: %(default)s)",
    },
    "run_id": {
        "default": DEFAULT_RUN_ID,
        "help": "stamp of the run (default: %(default)s)",
    },
    "keyword": {
        "default": POSITIVE_KEYWORD,
        "help": "positive token (default: %(default)s)",
    },
    "resume": {
        "action": "store_true",
        "default": False,
        "help": "reuse the finished stages",
    },
    "job": {
        "choices": list(STREAM_JOBS),
        "metavar": "JOB",
        "help": "one of: %(choices)s",
    },
    "job_root": {"help": "folder for the job's tables and saved progress"},
    "every": {
        "type": int,
        "default": None,
        "metavar": "SECONDS",
        "help": "keep running at this interval; without it, catch up and stop",
    },
    "batch_size": {
        "default": str(64 << 30),
        "metavar": "BYTES",
        "help": "most input per stream and batch (default: 64 GiB)",
    },
    "name": {
        "choices": list(QUERIES),
        "metavar": "NAME",
        "help": "one of the queries below",
    },
    "save_to": {"default": None, "help": "new Parquet folder for the whole result"},
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillscope", description="Customer behaviour analytics on Spark."
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=RawDescriptionHelpFormatter,
        )
        for parameter in list(inspect.signature(command).parameters)[1:]:
            flag = f"--{parameter.rstrip('_').replace('_', '-')}"
            spec = _OPTIONS[parameter]
            subparser.add_argument(
                flag, dest=parameter, required="default" not in spec, **spec
            )
    subparsers.choices["query"].epilog = "\n".join(
        f"{name}\n    {query.summary}" for name, query in QUERIES.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. An already active Spark session is reused and left running."""
    options = vars(build_parser().parse_args(argv))
    command_name = options.pop("command")
    n_rows = options.pop("rows")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillscope").setLevel(logging.INFO)
    active_session = SparkSession.getActiveSession()
    spark = active_session or build_session(f"tillscope {command_name}")
    try:
        with scratch_space(spark):
            result = COMMANDS[command_name](spark, **options)
            if result is not None:
                result.show(n_rows, truncate=False)
    finally:
        if not active_session:
            spark.stop()
