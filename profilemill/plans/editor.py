"""Queries on stored profiles: bulk editor reads and writes, and data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profilemill.jobs.editor import apply_edits
from profilemill.operators import edits, table_reports
from profilemill.operators.duplicates import find_duplicate_groups
from profilemill.runtime import create_work_folder
from profilemill.schemas import EDITABLE_FIELDS
from profilemill.sources.tables import Tables
from profilemill.streaming.ingest import start_edits
from profilemill.streaming.runner import AVAILABLE_NOW_TRIGGER, await_streams


def _apply_edits(tables: Tables, requests: DataFrame) -> DataFrame:
    table = tables.working_table()
    apply_edits(table, requests)
    return table.read()


def list_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored profiles in the editor's listing format."""
    return edits.listing(Tables(spark, data_dir).read("stored_profiles"))


def lookup_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching profile, or a not-found result, for each lookup request."""
    tables = Tables(spark, data_dir)
    return edits.resolve_lookups(
        tables.read("lookup_requests"), tables.read("stored_profiles")
    )


def insert_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the submitted profiles with new time-based ids and return the inserted rows."""
    tables = Tables(spark, data_dir)
    inserts = tables.read("edit_requests").filter("op = 'insert'")
    new_rows = _apply_edits(tables, inserts).join(edits.inserted_ids(inserts), "id")
    return new_rows.selectExpr(
        "request_id", "id", "left(id, 18) AS id_time", *EDITABLE_FIELDS
    )


def update_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert profiles from the update requests and return the resulting table."""
    tables = Tables(spark, data_dir)
    return _apply_edits(tables, tables.read("edit_requests").filter("op = 'update'"))


def delete_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the delete requests and return the resulting table."""
    tables = Tables(spark, data_dir)
    return _apply_edits(tables, tables.read("edit_requests").filter("op = 'delete'"))


def apply_profile_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the full log of inserts, updates and deletes and return the resulting table."""
    tables = Tables(spark, data_dir)
    requests = tables.read("edit_requests")
    return edits.with_row_refs(_apply_edits(tables, requests), requests)


def stream_apply_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a stream of edit requests, handling late arrivals and duplicates, and return the resulting table."""
    tables = Tables(spark, data_dir)
    table = tables.working_table()
    requests = tables.feed("edit_requests")
    await_streams(
        start_edits(requests, table, create_work_folder(spark), AVAILABLE_NOW_TRIGGER)
    )
    return edits.with_row_refs(table.read(), requests.read())


def profile_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completeness per column, since the table does not enforce required values."""
    return table_reports.compute_completeness(
        Tables(spark, data_dir).read("stored_profiles")
    )


def registrations_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored profiles by country, registration month and stated gender."""
    return table_reports.count_registrations(
        Tables(spark, data_dir).read("stored_profiles")
    )


def duplicate_profile_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group profiles of the same person stored under different ids, since inserts do not check for duplicates."""
    return find_duplicate_groups(Tables(spark, data_dir).read("stored_profiles"))
