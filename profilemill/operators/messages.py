"""Serialize profiles to JSON topic messages and parse them back. Parsing supports both streaming and batch input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profilemill.functions.ids import is_uuid
from profilemill.functions.json_text import with_parsed_json
from profilemill.runtime import PARSE_TASK_BYTES, repartition_small_input
from profilemill.schemas import INGEST_FIELDS, MESSAGE_FIELDS, build_string_schema

DEAD_LETTER_SCHEMA = (
    "msg_offset bigint, reason string, id string, msg_value binary, sent_at timestamp"
)


def encode_messages(
    profiles: DataFrame, postcode_is_json: Column | None = None
) -> DataFrame:
    """Add `msg_key` and `msg_value`, a UTF-8 JSON object of the twelve message fields, including nulls.

    Keying by profile id preserves per-profile ordering on a multi-partition topic.
    Where `postcode_is_json` is true, the postcode is already JSON (usually a number) and is written unquoted.
    """
    json_str = F.to_json(F.struct(*MESSAGE_FIELDS), {"ignoreNullFields": "false"})
    if postcode_is_json is not None:
        quoted_postcode = F.btrim(F.to_json(F.struct("postcode")), F.lit("{}"))
        unquoted_json = F.replace(
            json_str, quoted_postcode, F.concat(F.lit('"postcode":'), "postcode")
        )
        json_str = F.when(
            postcode_is_json & F.isnotnull("postcode"), unquoted_json
        ).otherwise(json_str)
    return profiles.withColumns(
        {"msg_key": F.lower("id").cast("binary"), "msg_value": json_str.cast("binary")}
    )


def messages_from_table(profiles: DataFrame) -> DataFrame:
    """Build one message per stored profile, with offsets from 0. `dob` is null because the table does not store it."""
    return encode_messages(
        profiles.withColumn("dob", F.lit(None).cast("string"))
    ).selectExpr(
        "monotonically_increasing_id() AS msg_offset",
        "msg_key",
        "msg_value",
        "current_timestamp() AS sent_at",
    )


def parse_messages(
    messages: DataFrame, fields: tuple[str, ...] = INGEST_FIELDS
) -> DataFrame:
    """Extract the given top-level fields of `msg_value` as string columns and add an `is_object` flag.

    Non-string values are returned as JSON text. All fields are null unless `msg_value` is a complete JSON object.
    """
    json_str = F.col("msg_value").cast("string")
    parsed = with_parsed_json(
        repartition_small_input(messages, PARSE_TASK_BYTES),
        "_object",
        json_str,
        build_string_schema(fields),
    )
    return parsed.selectExpr(
        "* EXCEPT (_object)", "_object IS NOT NULL AS is_object", "_object.*"
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Return `msg_offset` and the ingest fields for messages with a non-null id, without validating its format."""
    return (
        parse_messages(messages)
        .filter("id IS NOT NULL")
        .select("msg_offset", *INGEST_FIELDS)
    )


def valid_messages(
    messages: DataFrame, fields: tuple[str, ...] = INGEST_FIELDS
) -> DataFrame:
    """Return the parsed messages whose id is a valid UUID, with the id lowercased."""
    return filter_valid_ids(parse_messages(messages, fields))


def filter_valid_ids(parsed: DataFrame) -> DataFrame:
    """Keep rows whose `id` is a valid UUID and lowercase it to match the table's key format."""
    return parsed.filter(is_uuid("id")).withColumn("id", F.lower("id"))


def validate_messages(
    messages: DataFrame, fields: tuple[str, ...] = INGEST_FIELDS
) -> DataFrame:
    """Parse messages and add a rejection `reason`: `no_value`, `bad_json`, `no_id`, `bad_id`, or null if valid.

    The raw `msg_value` is retained only for rejected messages.
    """
    reason = (
        F.when(F.isnull("msg_value"), "no_value")
        .when(~F.col("is_object"), "bad_json")
        .when(F.isnull("id"), "no_id")
        .when(~is_uuid("id"), "bad_id")
    )
    return (
        parse_messages(messages, fields)
        .withColumn("reason", reason)
        .selectExpr(
            "msg_offset",
            "sent_at",
            "reason",
            "IF(reason IS NULL, NULL, msg_value) AS msg_value",
            *fields,
        )
    )


def select_dead_letters(validated: DataFrame) -> DataFrame:
    """Return the messages that cannot be written to the keyed table, using `DEAD_LETTER_SCHEMA`."""
    return validated.filter("reason IS NOT NULL").select(
        "msg_offset", "reason", "id", "msg_value", "sent_at"
    )
