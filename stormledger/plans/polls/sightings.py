"""Outage snapshots and the poll calendar, derived from the poll archive to build outage histories."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormledger.operators.latest import get_latest_records

SNAPSHOT_KEY = ("objectid", "polled_at")


def get_outage_snapshots(features: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by outage and poll, taking ``columns`` from the row with the highest ``feature_id``.

    An outage has at most one snapshot per poll, so a window over its snapshots is bounded by the poll count.
    """
    keyed_features = features.filter(F.col("objectid").isNotNull()).select(
        *SNAPSHOT_KEY, "feature_id", *columns
    )
    return get_latest_records(keyed_features, SNAPSHOT_KEY, ["feature_id"])


def build_poll_calendar(features: DataFrame) -> DataFrame:
    """Return one row per observed poll: ``polled_at``, a 1-based ``poll`` number and ``next_polled_at``.

    The unpartitioned window only processes distinct poll times: 35,040 a year at 15-minute intervals.
    """
    poll_window = Window.orderBy("polled_at")
    return (
        features.select("polled_at")
        .distinct()
        .withColumns(
            {
                "poll": F.row_number().over(poll_window),
                "next_polled_at": F.lead("polled_at").over(poll_window),
            }
        )
    )
