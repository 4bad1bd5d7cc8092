"""From a vendor's text export to the bar topic."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barlake.operators.coercion import split_records
from barlake.operators.publish import bar_messages
from barlake.session import use_utc
from barlake.sinks.tables import overwrite_table
from barlake.sources.vendor import MALFORMED, read_vendor_export


def publish_vendor_export(spark: SparkSession, export: str, rejected: str, send: Callable[[DataFrame], None]) -> None:
    """Type the bars of an export and send them to the bar topic as keyed JSON messages.

    Records that can't be typed go to the table ``rejected`` with the reason, before anything is sent, and
    don't stop the job. ``send`` writes the messages, for example :func:`barlake.sinks.outputs.publish` with a
    broker's address; its failure is the job's failure.
    """
    use_utc(spark)
    bars, refused = split_records(read_vendor_export(spark, export), MALFORMED)
    overwrite_table(refused, rejected)
    send(bar_messages(bars))
