"""Entity resolution for outage IDs, needed because feeds renumber outages and utilities merge incidents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.operators.components import connected_components
from stormledger.operators.joins import lookup_join
from stormledger.sources.inputs import Inputs, read_input
from stormledger.sources.scratch import materialize


def resolve_outage_identities(outage_incidents: DataFrame) -> DataFrame:
    """Group ``objectid`` values that are transitively linked by having shared an ``incident_id``.

    Each outage is linked only to its incident's minimum ``objectid`` rather than pairwise, so the
    edge count is bounded by the number of distinct rows.
    """
    objectid = F.col("objectid")
    pairs = materialize(
        outage_incidents.filter(objectid.isNotNull())
        .select("objectid", F.nullif("incident_id", F.lit("")).alias("incident_id"))
        .distinct(),
        "incident-pairs",
    )
    incidents = (
        pairs.filter(F.col("incident_id").isNotNull())
        .groupBy("incident_id")
        .agg(F.min(objectid).alias("least"))
    )
    edges = lookup_join(pairs, incidents, ["incident_id"], "inner").filter(
        objectid != F.col("least")
    )
    components = connected_components(
        edges.select(objectid.alias("a"), F.col("least").alias("b"))
    )

    # Count each incident once, at its minimum objectid, so group totals need only a sum.
    outages = (
        pairs.select(objectid.alias("node"), F.lit(0).alias("incidents"))
        .union(incidents.select("least", F.lit(1)))
        .groupBy("node")
        .agg(F.sum("incidents").alias("incidents"))
    )
    members = materialize(
        outages.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        ),
        "members",
    )
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"),
        F.count("*").alias("group_objects"),
        F.sum("incidents").alias("group_incidents"),
    )
    return lookup_join(members, groups, ["component"]).select(
        F.col("node").alias("objectid"), "group_id", "group_objects", "group_incidents"
    )


def incident_identity_groups(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Resolve which stored and polled outage IDs refer to the same event."""
    stored = read_input(spark, inputs, "outage_data").select("objectid", "incident_id")
    polled = read_input(spark, inputs, "outage_features").select(
        "objectid", "incidentid"
    )
    return resolve_outage_identities(stored.union(polled))
