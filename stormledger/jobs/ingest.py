"""Ingest outages into the warehouse from raw responses, the poll archive or a cleaned batch."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions.clock import to_epoch_day
from stormledger.operators.joins import semi_join, anti_join, split_by_bloom_filter
from stormledger.operators.merge import (
    find_matched_keys,
    merge_newer,
    deduplicate_source,
    apply_updates,
    split_source,
)
from stormledger.plans.feeds.responses import (
    extract_outage_records,
    find_rejected_responses,
)
from stormledger.plans.polls.cleaning import to_outages
from stormledger.plans.warehouse.batches import stage_batch
from stormledger.schemas import ORIGIN, ORIGIN_TYPE
from stormledger.sources.inputs import Inputs
from stormledger.sources.scratch import materialize, materialize_and_count
from stormledger.sources.table import Batch
from stormledger.sources.warehouse import Warehouse

STAGE = "outage_stage"
PROCESSED_RESPONSES = "handled_responses"
RESPONSE_QUARANTINE = "response_quarantine"
AMBIGUOUS_QUARANTINE = "ambiguous_outage_quarantine"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Counts of staged rows and newly quarantined responses or rows for one load."""

    rows_loaded: int
    quarantined: int = 0


def _log_report(report: LoadReport) -> LoadReport:
    logger.info(
        "staged %d outage rows, quarantined %d", report.rows_loaded, report.quarantined
    )
    return report


def _overwrite_staging(warehouse: Warehouse, df: DataFrame) -> tuple[DataFrame, int]:
    """Overwrite the staging table unless ``df`` is empty, and return the newly staged rows and their count."""
    staging_table = warehouse.table(STAGE)
    count = staging_table.replace(df, unless_empty=True)
    if logger.isEnabledFor(logging.DEBUG):
        logger.debug("a staged record: %s", staging_table.read().first())
    return staging_table.read() if count else staging_table.read().limit(0), count


def _upsert_newer(warehouse: Warehouse, records: DataFrame, staged_count: int) -> None:
    outages = warehouse.outages(create=True)
    if staged_count or not outages.version:
        partitions = outages.touched_by(records)
        outages.replace(
            merge_newer(outages.read(partitions), records, "objectid", ORIGIN),
            partitions,
        )


def load_responses(
    warehouse: Warehouse, responses: DataFrame | None = None
) -> LoadReport:
    """Clean, geolocate and upsert the features in ``responses`` (default: the ``outage_responses`` input).

    Responses that failed, are malformed or lack a required attribute are quarantined with the reason.
    The result is equivalent to applying the features in landing order, regardless of batching.
    Responses processed by an earlier run are skipped.
    """
    responses = warehouse.input("outage_responses") if responses is None else responses
    processed = warehouse.table(PROCESSED_RESPONSES, to_epoch_day("landed_at"))
    unprocessed = responses.select("response_id", "landed_at")
    if processed.version:
        unprocessed = anti_join(
            unprocessed,
            processed.read(processed.touched_by(unprocessed)),
            ["response_id"],
        )
        unprocessed, count = materialize_and_count(unprocessed, "fresh-responses")
        if not count:
            return _log_report(LoadReport(0))
        responses = semi_join(responses, unprocessed, ["response_id"])
    staged, staged_count = _overwrite_staging(
        warehouse, extract_outage_records(responses)
    )

    # Reparse only the few responses that produced no staged rows, to get the rejection reason.
    loaded_ids = staged.selectExpr(f"{ORIGIN}.delivery_id AS response_id")
    rejected = find_rejected_responses(
        anti_join(responses, loaded_ids, ["response_id"])
    )
    quarantine = warehouse.table(RESPONSE_QUARANTINE)
    if quarantine.version:
        rejected = anti_join(rejected, quarantine.read(), ["response_id"])
    _, quarantined_count = quarantine.append(rejected)

    _upsert_newer(
        warehouse, deduplicate_source(staged, "objectid", [ORIGIN]), staged_count
    )
    processed.append(unprocessed)
    return _log_report(LoadReport(staged_count, quarantined_count))


def backfill_features(
    warehouse: Warehouse, features: DataFrame | None = None
) -> LoadReport:
    """Upsert each outage's latest polled state from ``features`` (default: the full ``outage_features`` input)."""
    features = warehouse.input("outage_features") if features is None else features
    latest_features = deduplicate_source(
        features, "objectid", ["polled_at", "feature_id"]
    )
    origin = F.expr(
        f"CAST(struct('archive', polled_at, NULL, feature_id, 0) AS {ORIGIN_TYPE}) AS {ORIGIN}"
    )
    staged, staged_count = _overwrite_staging(
        warehouse, to_outages(latest_features, origin)
    )
    _upsert_newer(warehouse, staged, staged_count)
    return _log_report(LoadReport(staged_count))


class StagedMerge:
    """A cleaned batch that is staged and matched against the stored outages, but not merged yet.

    Multiple batch rows matching the same stored ``objectid`` are ambiguous, since there is no way to tell
    which is newer. These rows are quarantined and the stored rows are left unchanged.
    """

    def __init__(self, warehouse: Warehouse, batch: DataFrame):
        staged, self._staged_rows = _overwrite_staging(warehouse, stage_batch(batch))
        self._outages = warehouse.outages(create=True)
        self._quarantine = warehouse.table(AMBIGUOUS_QUARANTINE)
        self._blocks = self._outages.touched_by(staged)
        self.stored = self._outages.read(self._blocks)
        self._matched = materialize(
            find_matched_keys(self.stored, staged, "objectid"), "matched-keys"
        )
        self.updates, self.inserts, self._ambiguous = split_source(
            staged, self._matched, "objectid"
        )

    def publish(self, batch_key: Batch) -> LoadReport:
        """Quarantine ambiguous rows and publish the merged table. An empty batch leaves an existing table unchanged."""
        _, quarantined_count = self._quarantine.append(self._ambiguous, batch_key)
        candidates, unchanged = split_by_bloom_filter(
            self.stored, self._matched, ["objectid"]
        )
        updated = apply_updates(candidates, self.updates, "objectid").unionByName(
            unchanged
        )
        merged = updated.unionByName(self.inserts, allowMissingColumns=True)
        self._outages.replace(merged, self._blocks, batch_key, unless_empty=True)
        return _log_report(LoadReport(self._staged_rows, quarantined_count))


def merge_batch(
    warehouse: Warehouse, batch: DataFrame | None = None, *, batch_id: str
) -> LoadReport:
    """Stage cleaned records (default: the ``outage_batch`` input) and merge them on ``objectid``.

    A call with the ``batch_id`` of the last merged batch is treated as a retry and loads nothing.
    """
    batch_key = Batch("stage_merge", batch_id)
    if warehouse.outages().holds(batch_key):
        return _log_report(LoadReport(0))
    return StagedMerge(
        warehouse, warehouse.input("outage_batch") if batch is None else batch
    ).publish(batch_key)


def read_stored_outages(warehouse: Warehouse) -> DataFrame:
    """Read the outage table's twelve data columns, dropping the origin metadata."""
    return warehouse.outages().read().drop(ORIGIN)


def outage_ingest_job(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Upsert the raw feed responses into the stored outages and return the full table."""
    warehouse = Warehouse.scratch(spark, inputs)
    load_responses(warehouse)
    return read_stored_outages(warehouse)


def outage_backfill_merge(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Backfill from the poll archive after downtime and return the full outage table."""
    warehouse = Warehouse.scratch(spark, inputs)
    backfill_features(warehouse)
    return read_stored_outages(warehouse)


def outage_stage_merge(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Merge the batch of cleaned records into the stored outages and return the full table."""
    warehouse = Warehouse.scratch(spark, inputs)
    merge_batch(warehouse, batch_id="first")
    return read_stored_outages(warehouse)
