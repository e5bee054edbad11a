"""Identity resolution: group customer ids that are linked, directly or transitively, by shared applications."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from lendmill.operators.components import components
from lendmill.operators.rows import prepend_key_hash
from lendmill.operators.skew import look_up
from lendmill.scratch import materialize


def build_identity_groups(applications: DataFrame) -> DataFrame:
    """Return each customer with its ``group_id`` (the group's minimum customer id) and ``group_size``."""
    identified = applications.filter(col("customer_id").isNotNull())
    members = components(_build_edges(identified))
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    linked = look_up(
        members, materialize(groups, "groups"), ["component"]
    ).withColumnRenamed("node", "customer_id")
    return (
        identified.select("customer_id")
        .distinct()
        .join(linked, "customer_id", "left")
        .select(
            "customer_id",
            coalesce("group_id", "customer_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def _build_edges(applications: DataFrame) -> DataFrame:
    """Link each customer on a shared application to its minimum customer id, avoiding all-pairs edges."""
    applicants = applications.filter(col("application_id").isNotNull()).select(
        "application_id", "customer_id"
    )
    shared = (
        applicants.groupBy(*prepend_key_hash("application_id"))
        .agg(F.min("customer_id").alias("low"), F.max("customer_id").alias("greatest"))
        .filter("low != greatest")
    )
    edges = look_up(
        applicants,
        materialize(shared.select("application_id", "low"), "shared"),
        ["application_id"],
    )
    return edges.select("low", "customer_id")
