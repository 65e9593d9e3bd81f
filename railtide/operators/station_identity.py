"""Entity resolution for station records linked by shared names or EVA numbers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtide.operators.components import connected_components
from railtide.operators.skew import join_with_skew_handling
from railtide.sources.workspace import materialize


def find_identity_groups(records: DataFrame) -> DataFrame:
    """Group records that are transitively connected by equal names or EVA numbers.

    Returns each record's group id, along with the group's size and its distinct name and EVA counts.

    A record is linked only to the first record with its name and the first with its EVA number. This yields
    the same connected components as linking all pairs, with at most one edge per record.
    """
    linked = records.select("record_id", "name", "eva")
    for key in ("name", "eva"):
        min_ids = (
            records.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.min("record_id").alias(f"by_{key}"))
        )
        linked = join_with_skew_handling(linked, min_ids, key).drop(key)
    linked = materialize(linked)

    components = connected_components(
        linked.select(F.col("by_name").alias("a"), F.col("by_eva").alias("b"))
    )
    labelled = (
        linked.withColumn("node", F.coalesce("by_name", "by_eva", "record_id"))
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    groups = labelled.groupBy("component").agg(
        F.min("record_id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.count_if(F.col("by_name") == F.col("record_id")).alias("name_count"),
        F.count_if(F.col("by_eva") == F.col("record_id")).alias("eva_count"),
    )
    return join_with_skew_handling(
        labelled.select("record_id", "component"), groups, "component"
    ).drop("component")
