"""Command-line interface."""

from __future__ import annotations

import argparse
import logging
import signal
import threading
from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from stationbook.application import Application, RunPlan
from stationbook.config import Config, load_config
from stationbook.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Validate the arguments and configuration before starting Spark and running the steps."""
    parser = _build_parser()
    args = vars(parser.parse_args(argv))
    config_path = args.pop("config")
    follow = args.pop("follow")
    if not follow and not any(args.values()):
        parser.error("nothing to do")
    if not args["ingest"] and (args["resume"] or args["max_records"]):
        parser.error("--max-records and --resume go with --ingest")
    try:
        config = load_config(config_path)
        plan = RunPlan(**args)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    with _managed_session(config) as spark:
        application = Application(spark, config)
        application.run(plan)
        if follow:
            _await_shutdown(application.follow())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stationbook",
        description="Ingest, process and look up daily station temperatures.",
        epilog="The chosen steps run in the order in which they are listed here.",
    )
    add = parser.add_argument
    add(
        "--config", metavar="FILE", help="JSON file that overrides the default settings"
    )
    add("--ingest", action="store_true", help="ingest the source's new readings")
    add(
        "--max-records",
        type=int,
        metavar="N",
        help="stop ingest after storing N readings",
    )
    add(
        "--resume",
        action="store_true",
        help="take only readings after the last one ingested",
    )
    add(
        "--compact",
        action="store_true",
        help="fold all ingested changes into the table",
    )
    add(
        "--unused",
        action="store_true",
        help="list the store's folders that are no longer in use",
    )
    add("--preview", action="store_true", help="show the table's first ten rows")
    add(
        "--process",
        action="store_true",
        help="show statistics, compare trees and save one",
    )
    add(
        "--lookup",
        dest="lookups",
        action="append",
        default=[],
        metavar="ID",
        help="show a station's highest temperature; may be repeated",
    )
    add(
        "--follow",
        action="store_true",
        help="keep ingesting new files until interrupted",
    )
    return parser


def _managed_session(config: Config) -> AbstractContextManager[SparkSession]:
    """Reuse the active session unchanged, or build one from the config that stops on exit."""
    active_session = SparkSession.getActiveSession()
    if active_session:
        return nullcontext(active_session)
    memory = config["spark"]["executor_memory"]
    settings = ({"spark.executor.memory": memory} if memory else {}) | config["spark"][
        "settings"
    ]
    return build_session(config["spark"]["app_name"], settings)


def _await_shutdown(query: StreamingQuery) -> None:
    """Block until the query terminates, stopping it on SIGINT or SIGTERM."""
    shutdown_requested = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: shutdown_requested.set())
    while not query.awaitTermination(1):
        if shutdown_requested.is_set():
            query.stop()
