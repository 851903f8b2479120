"""Business rules for outage columns, shared by all jobs and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stormledger.functions.numbers import parse_count

# The placeholder for null strings, and the outage type excluded from analysis.
UNKNOWN = "Unknown"
PLANNED = "Planned"

_OBJECTID_BLOCK_BITS = 14


def or_unknown(text: str) -> Column:
    """Replace null with the ``UNKNOWN`` placeholder. Empty strings are preserved."""
    return F.expr(f"coalesce({text}, '{UNKNOWN}')")


def is_unplanned(outage_type: str = "outage_type") -> Column:
    """Return a predicate matching outage types that are neither null nor exactly ``Planned``."""
    return F.expr(f"{outage_type} != '{PLANNED}'")


def has_positive_duration() -> Column:
    """Return a predicate matching outages whose estimated restoration time is after their start time."""
    return F.expr("end_time > start_time")


def parse_customer_count() -> Column:
    """Parse a stored outage's ``customers_affected``, defaulting to 0 unless it is one to nine digits."""
    return F.coalesce(parse_count("customers_affected"), F.lit(0))


def objectid_partition() -> Column:
    """Return the partition expression for tables keyed by ``objectid``.

    Feeds assign increasing ids, so a poll affects only the last few partitions of 16,384 ids each.
    """
    return F.shiftright("objectid", _OBJECTID_BLOCK_BITS)
