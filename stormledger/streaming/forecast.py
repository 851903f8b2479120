"""Update the county forecast incrementally as weather rows arrive, instead of once a day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stormledger.functions.outages import is_unplanned
from stormledger.operators.joins import semi_join
from stormledger.plans.forecast import persistence
from stormledger.schemas import MEASURES
from stormledger.sources.inputs import Inputs
from stormledger.sources.table import Batch
from stormledger.sources.warehouse import Warehouse
from stormledger.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    for_each_batch,
    read_stream,
)

LIVE_FORECASTS = "live_county_forecasts"
LIVE_OBSERVATIONS = "live_county_observations"
LIVE_OUTAGE_STARTS = "live_outage_starts"

INCIDENT_PARTITIONS = 64


def update_forecast(warehouse: Warehouse, weather: DataFrame, batch: Batch) -> None:
    """Upsert a batch of weather into each county's latest observations, and republish the forecast.

    The state has one row per county. Outages are assumed to be static: the first batch snapshots the required outage
    data, partitioned by incident, and initializes every county. Later batches read only their incidents' partitions.
    """
    state_table = warehouse.table(LIVE_OBSERVATIONS)
    outage_starts_table = warehouse.table(
        LIVE_OUTAGE_STARTS, F.pmod(F.hash("incident_id"), INCIDENT_PARTITIONS)
    )
    if state_table.version:
        outages = semi_join(
            outage_starts_table.read(outage_starts_table.touched_by(weather)),
            weather,
            ["incident_id"],
        )
    else:
        unplanned = warehouse.outages().read().filter(is_unplanned())
        outages = unplanned.select("incident_id", "county", "start_time", "outage_type")
        outage_starts_table.replace(outages.dropna().distinct())
    joined = persistence.join_first_weather(outages, weather)
    observations = persistence.extract_observations(joined, "county").select(
        "county", "hour", *MEASURES
    )
    state_table.upsert(
        observations,
        lambda df: persistence.get_latest_observations(df, "county"),
        batch,
    )
    forecast = persistence.build_county_forecast(
        state_table.read().withColumns(persistence.unwrap_observations())
    )
    warehouse.table(LIVE_FORECASTS).replace(forecast, batch=batch)


def start_county_forecast(
    warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a query that updates the live county forecasts after each batch of weather rows."""
    weather = read_stream(warehouse, "weather_data", pace).select(
        "incident_id", *MEASURES
    )
    return for_each_batch(weather, warehouse, LIVE_FORECASTS, pace, update_forecast)


def stream_county_forecast(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Join the weather stream to the stored outages and return the final county forecast."""
    warehouse = Warehouse.scratch(spark, inputs)
    start_county_forecast(warehouse).awaitTermination()
    return warehouse.table(LIVE_FORECASTS).read()
