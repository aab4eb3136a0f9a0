"""Data quality and summary reports for the profile table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilemill.functions.labels import NEGATIVE, POSITIVE
from profilemill.functions.text import extract_country, is_blank, extract_month
from profilemill.schemas import EDITABLE_FIELDS


def compute_completeness(
    profiles: DataFrame, columns: tuple[str, ...] = EDITABLE_FIELDS
) -> DataFrame:
    """Return the null, blank, populated and distinct value counts and the maximum length of each string column."""
    value_counts = (
        profiles.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Add a zero count per column so that every column is reported even if the table is empty.
    zero_counts = profiles.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(columns))).alias("column_name"), F.lit(0).alias("count")
    )
    count = F.col("count")
    is_null = F.isnull("value")
    is_populated = ~is_blank("value")
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(F.when(is_null, count).otherwise(0)).alias("nulls"),
            F.sum(F.when(~is_null & ~is_populated, count).otherwise(0)).alias("blanks"),
            F.sum(F.when(is_populated, count).otherwise(0)).alias("filled"),
            F.count_if(is_populated).alias("distinct_values"),
            F.max(F.length("value")).alias("max_length"),
        )
    )


def count_registrations(profiles: DataFrame) -> DataFrame:
    """Count profiles per country and registration month, broken down by stated gender."""
    country = extract_country(F.col("address"))
    month = extract_month(F.col("registrationdate"))
    counts = profiles.groupBy(country.alias("country"), month.alias("month")).agg(
        F.count("*").alias("profiles"),
        F.count_if(F.lower("gender") == POSITIVE).alias(POSITIVE),
        F.count_if(F.lower("gender") == NEGATIVE).alias(NEGATIVE),
    )
    return counts.withColumn(
        "other", F.col("profiles") - F.col(POSITIVE) - F.col(NEGATIVE)
    )
