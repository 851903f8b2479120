"""Convert polled features to outage records, normalizing names, timestamps, nulls, counts and coordinates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions.clock import from_epoch_millis
from stormledger.functions.geo import mercator_to_degrees
from stormledger.functions.numbers import lenient_count
from stormledger.functions.outages import or_unknown
from stormledger.operators.series import repartition_by_row_count
from stormledger.schemas import INPUT_TABLES, OUTAGE_COLUMNS, REQUIRED_ATTRIBUTES
from stormledger.sources.inputs import Inputs, read_raw_input, read_input

# Maps each feed attribute to its outage column name.
COLUMN_OF_ATTRIBUTE = {
    "OBJECTID": "objectid",
    "IncidentId": "incident_id",
    "UtilityCompany": "utility_company",
    "StartDate": "start_time",
    "EstimatedRestoreDate": "end_time",
    "Cause": "cause",
    "ImpactedCustomers": "customers_affected",
    "County": "county",
    "OutageStatus": "status",
    "OutageType": "outage_type",
}

# Attributes whose nulls are filled with the UNKNOWN placeholder.
FILLED_ATTRIBUTES = ("UtilityCompany", "Cause", "County", "OutageStatus")

_CONVERSIONS = {
    "StartDate": from_epoch_millis,
    "EstimatedRestoreDate": from_epoch_millis,
    "ImpactedCustomers": lenient_count,
    **dict.fromkeys(FILLED_ATTRIBUTES, or_unknown),
}


def with_all_attributes(features: DataFrame) -> DataFrame:
    """Lowercase column names and add missing optional columns as nulls.

    Raises ``ValueError`` if the start date, restoration estimate or customer count column is missing.
    """
    normalized = features.toDF(*(name.lower() for name in features.columns))
    existing = normalized.columns
    missing = [name for name in REQUIRED_ATTRIBUTES if name.lower() not in existing]
    if missing:
        raise ValueError(f"the features lack required columns: {', '.join(missing)}")
    schema = INPUT_TABLES["outage_features"]
    optional = [*map(str.lower, COLUMN_OF_ATTRIBUTE), "x", "y", "geometry"]
    return normalized.select(
        "*",
        *(
            F.lit(None).cast(schema[name]).alias(name)
            for name in optional
            if name not in existing
        ),
    )


def cleaned_attribute_columns() -> dict[str, Column]:
    """Return expressions for the ten cleaned feature attributes, keyed by outage column name."""
    return {
        target: _CONVERSIONS.get(source, F.expr)(source.lower())
        for source, target in COLUMN_OF_ATTRIBUTE.items()
    }


def location_columns() -> dict[str, Column]:
    """Return expressions for a feature's ``longitude`` and ``latitude``.

    Each coordinate comes from the geometry, falling back to the top-level attribute if it is null or 0.
    """
    return mercator_to_degrees(
        "IF(geometry.x != 0, geometry.x, x)", "IF(geometry.y != 0, geometry.y, y)"
    )


def to_outages(features: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Convert features to the stored outage table's schema, followed by ``extra_columns``."""
    columns = cleaned_attribute_columns() | location_columns()
    columns["customers_affected"] = columns["customers_affected"].cast("string")
    return (
        with_all_attributes(features)
        .withColumns(columns)
        .select(*OUTAGE_COLUMNS, *extra_columns)
    )


def clean_features(features: DataFrame) -> DataFrame:
    """Deduplicate features and clean their attributes, dropping unmapped columns."""
    mapped = with_all_attributes(features).select(
        "feature_id", *map(str.lower, COLUMN_OF_ATTRIBUTE)
    )
    deduplicated = repartition_by_row_count(mapped, "feature_id").distinct()
    return deduplicated.withColumns(cleaned_attribute_columns()).select(
        "feature_id", *COLUMN_OF_ATTRIBUTE.values()
    )


def geolocate_features(features: DataFrame) -> DataFrame:
    """Return each feature's longitude and latitude, deduplicated by ``feature_id``."""
    locations = features.withColumns(location_columns()).select(
        "feature_id", "objectid", "longitude", "latitude"
    )
    return locations.dropDuplicates(["feature_id"])


def outage_clean(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Rename polled feature columns and clean timestamps, null strings and customer counts."""
    return clean_features(read_raw_input(spark, inputs, "outage_features"))


def outage_geolocate(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Convert each polled feature's Mercator coordinates to longitude and latitude."""
    return geolocate_features(read_input(spark, inputs, "outage_features"))
