"""Streaming jobs run to completion over the tables of a data folder.

Each job streams the table's files (``availableNow``) through its consumer, with its
checkpoint and outputs under the shared folder, and returns what the consumer holds
once the stream is drained. Running the job again resumes from the checkpoint and
adds nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import read_table
from ..sources.workdir import dir_for_input
from ..streaming.change_feed import run_change_publisher, run_ledger_landing
from ..streaming.counters import run_bind_counters
from ..streaming.intake import run_request_intake
from ..streaming.ledger_billing import run_change_feed_billing


def _files(root: str, table: str) -> str:
    return os.path.join(root, f"{table}*.parquet")


def change_feed_stream(spark: SparkSession, root: str) -> DataFrame:
    """The change-feed publisher run continuously over arriving change records."""
    return run_change_publisher(spark, _files(root, "item_changes"), dir_for_input(spark, "change_feed_stream", root))


def change_feed_billing(spark: SparkSession, root: str) -> DataFrame:
    """The change feed landed as full ledger rows, and every order month billed from them."""
    return run_change_feed_billing(spark, _files(root, "item_changes"), dir_for_input(spark, "change_feed_billing", root))


def ledger_landing_stream(spark: SparkSession, root: str) -> DataFrame:
    """The change feed landed into the ledger by a second, independent consumer."""
    return run_ledger_landing(spark, _files(root, "item_changes"), dir_for_input(spark, "ledger_landing_stream", root))


def bind_counters_stream(spark: SparkSession, root: str) -> DataFrame:
    """Agency bind counters kept current while change records stream in."""
    return run_bind_counters(spark, _files(root, "item_changes"), dir_for_input(spark, "bind_counters_stream", root))


def request_intake_stream(spark: SparkSession, root: str) -> DataFrame:
    """Quote intake run continuously over the stream of API calls."""
    return run_request_intake(spark, _files(root, "quote_requests"), read_table(spark, root, "rate_card"),
                              dir_for_input(spark, "request_intake_stream", root))
