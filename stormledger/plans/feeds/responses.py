"""Feature extraction, validation and schema drift detection for raw feed responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions import sql
from stormledger.functions.clock import seconds_between
from stormledger.functions.numbers import NAN_TO_NULL_SQL
from stormledger.plans.polls.cleaning import (
    COLUMN_OF_ATTRIBUTE,
    FILLED_ATTRIBUTES,
    to_outages,
)
from stormledger.schemas import FEED_ATTRIBUTES, ORIGIN, ORIGIN_TYPE
from stormledger.sources import feed
from stormledger.sources.inputs import Inputs, read_input


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate by ``response_id`` and count ``deliveries``. Rows with the same id are assumed identical."""
    payload_exprs = (
        f"first({name}) AS {name}"
        for name in responses.columns
        if name != "response_id"
    )
    return responses.groupBy("response_id").agg(
        *sql(*payload_exprs, "count(*) AS deliveries")
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses and add the parsed ``document`` and its ``verdict``."""
    documents = feed.with_documents(
        deduplicate_responses(responses), feed.quote_text_attributes_sql()
    )
    return documents.withColumn("verdict", feed.classify_response())


def extract_features(responses: DataFrame) -> DataFrame:
    """Return one typed, uncleaned record per feature of each distinct, well-formed HTTP 200 response."""
    return feed.explode_features(parse_responses(responses), "response_id").selectExpr(
        "* EXCEPT (geometry)",
        *(
            NAN_TO_NULL_SQL.format(f"geometry.{axis}") + f" AS geometry_{axis}"
            for axis in "xy"
        ),
    )


def _ensure_file_column(responses: DataFrame) -> DataFrame:
    """Add a null ``file`` column if it is missing. Only responses landed as files have one."""
    return (
        responses
        if "file" in responses.columns
        else responses.withColumn("file", F.lit(None).cast("string"))
    )


def extract_outage_records(responses: DataFrame) -> DataFrame:
    """Convert the features of valid responses to outage rows with lineage metadata.

    An attribute that a response omits entirely stays null instead of being filled with the placeholder.
    """
    presence_exprs = {
        COLUMN_OF_ATTRIBUTE[attribute]: feed.is_sent(attribute)
        for attribute in FILLED_ATTRIBUTES
    }
    presence_fields = ", ".join(
        f"{expr} AS {name}" for name, expr in presence_exprs.items()
    )
    parsed = parse_responses(_ensure_file_column(responses))
    valid_responses = parsed.filter("verdict = 'ok'").selectExpr(
        "*", f"struct({presence_fields}) AS sent"
    )
    features = feed.explode_features(
        valid_responses, "response_id", "landed_at", "file", "sent"
    )
    origin = F.expr(
        f"CAST(struct('feed', landed_at, file, response_id, feature_index) AS {ORIGIN_TYPE}) AS {ORIGIN}"
    )
    return (
        to_outages(features, origin, "sent")
        .withColumns(
            {name: F.expr(f"IF(sent.{name}, {name}, NULL)") for name in presence_exprs}
        )
        .drop("sent")
    )


def find_rejected_responses(responses: DataFrame) -> DataFrame:
    """Return distinct failed, malformed or incomplete responses with a ``reason``. Empty ones are not rejected."""
    responses = _ensure_file_column(responses)
    rejected = parse_responses(responses).filter("verdict NOT IN ('ok', 'empty')")
    return rejected.selectExpr(*responses.columns, "verdict AS reason")


def audit_responses(responses: DataFrame) -> DataFrame:
    """Return one row per response with its ``verdict``, feature count, delivery count and landing delay."""
    return feed.with_documents(deduplicate_responses(responses)).select(
        "response_id",
        "feed_id",
        "polled_at",
        feed.classify_response().alias("verdict"),
        F.expr("coalesce(array_size(document.features), 0L) AS features"),
        "deliveries",
        seconds_between("polled_at", "landed_at").alias("delay_seconds"),
    )


def profile_feed_attributes(responses: DataFrame) -> DataFrame:
    """Profile each feed's attribute names and JSON types, flagging the attributes that ingestion maps."""
    documents = feed.with_documents(
        deduplicate_responses(responses), attributes=feed.ALL_ATTRIBUTES
    )
    response_keys = ["feed_id", "response_id", "polled_at"]
    key_and_type = f"entry -> struct(entry.key AS attribute, {feed.json_type_sql('entry.value')} AS json_type)"
    return (
        documents.select(
            *response_keys,
            F.explode("document.features.attributes").alias("attributes"),
        )
        .selectExpr(
            *response_keys,
            f"inline(array_distinct(transform(map_entries(attributes), {key_and_type})))",
        )
        .groupBy(*response_keys, "attribute", "json_type")
        .agg(F.count("*").alias("features"))
        .groupBy("feed_id", "attribute", "json_type")
        .agg(
            F.sum("features").alias("features"),
            F.count("*").alias("responses"),
            F.min("polled_at").alias("first_polled_at"),
            F.max("polled_at").alias("last_polled_at"),
        )
        .withColumn("mapped", F.col("attribute").isin(*FEED_ATTRIBUTES))
    )


def feature_extract(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Flatten raw feed responses into one typed record per feature, before any cleaning."""
    return extract_features(read_input(spark, inputs, "outage_responses"))


def response_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report each response's validation result, so that failed polls can be distinguished from empty ones."""
    return audit_responses(read_input(spark, inputs, "outage_responses"))


def feed_schema_drift(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List the attributes and JSON types observed in each feed, including those dropped during ingestion."""
    return profile_feed_attributes(read_input(spark, inputs, "outage_responses"))
