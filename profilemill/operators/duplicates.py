"""Entity resolution: find profiles that represent the same person under different ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilemill.functions.text import normalize_text
from profilemill.operators.components import connected_components
from profilemill.operators.skew import lookup_join


def find_duplicate_groups(profiles: DataFrame) -> DataFrame:
    """Return `id, group_id, group_size`, grouping profiles transitively linked by a shared email or phone."""
    contact_map = F.create_map(
        F.lit("email"),
        normalize_text("email"),
        F.lit("phone"),
        F.regexp_replace("phone", "[^0-9]", ""),
    )
    contacts = profiles.select(
        "id", F.explode(contact_map).alias("kind", "value")
    ).filter("value != ''")
    contact_stats = contacts.groupBy("kind", "value").agg(
        F.min("id").alias("first"), F.count("*").alias("holders")
    )
    # Link each profile only to the smallest id sharing the value, which keeps the edge count linear.
    edges = lookup_join(
        contacts, contact_stats.filter("holders > 1"), ["kind", "value"], "id", "inner"
    )

    components = connected_components(edges.selectExpr("id AS a", "first AS b"))
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    memberships = lookup_join(
        components, groups, ["component"], "node"
    ).withColumnRenamed("node", "id")
    return (
        profiles.select("id")
        .join(memberships, "id", "left")
        .selectExpr(
            "id",
            "coalesce(group_id, id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )
