"""Common table expressions shared by the queries' DuckDB statements."""

from profilemill.schemas import EDITABLE_FIELDS, INGEST_FIELDS, PROFILE_FIELDS


def format_each(
    template: str, names: tuple[str, ...] | list[str], separator: str = ", "
) -> str:
    """Substitute each name for `{0}` in `template` and join the results with `separator`."""
    return separator.join(template.format(name) for name in names)


FIELDS = ", ".join(PROFILE_FIELDS)
EDITABLE = ", ".join(EDITABLE_FIELDS)
UUID_PATTERN = "'[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}'"

# `message_entries` holds the last value of each top-level JSON key. `messages` holds every message with its ingest
# fields, and `valid` keeps those whose id is a UUID. Invalid UTF-8 bytes are replaced with U+FFFD.
MESSAGES_CTE = f"""
message_texts AS (
    SELECT msg_offset, sent_at, msg_value, coalesce(try(decode(msg_value)), array_to_string(list_transform(
        regexp_extract_all(hex(msg_value), '[CD].[89AB].|E.([89AB].){{1,2}}|F[0-4]([89AB].){{1,3}}|..'),
        lambda piece: coalesce(try(decode(unhex(piece))), chr(65533))), '')) AS text
    FROM profile_messages
), message_objects AS (
    SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\\s*\\{{') THEN text END AS object
    FROM message_texts
), message_entries AS (
    SELECT msg_offset, entry.key, entry.type, entry.value ->> '$' AS value
    FROM message_objects, json_each(object) AS entry
    QUALIFY entry.id = max(entry.id) OVER (PARTITION BY msg_offset, entry.key)
), messages AS (
    SELECT msg_offset, timezone('UTC', sent_at) AS sent_at, msg_value, object IS NOT NULL AS is_object,
        {format_each("max(value) FILTER (key = '{0}') AS {0}", INGEST_FIELDS)}
    FROM message_objects LEFT JOIN message_entries USING (msg_offset)
    GROUP BY ALL
), valid AS (
    SELECT * REPLACE (lower(id) AS id) FROM messages WHERE regexp_full_match(id, {UUID_PATTERN})
), last_messages AS (
    SELECT * FROM valid QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY id)
)"""

# `edits` holds the accepted updates and deletes, deduplicated. `last_edits` keeps the latest edit per id.
EDITS_CTE = f"""
edits AS (
    SELECT DISTINCT request_id, timezone('UTC', received_at) AS received_at, op, lower(target_id) AS id,
        {format_each("CASE WHEN op = 'update' THEN coalesce(form.{0}, '') END AS {0}", EDITABLE_FIELDS)}
    FROM edit_requests
    WHERE op IN ('update', 'delete') AND regexp_full_match(target_id, {UUID_PATTERN})
), last_edits AS (
    SELECT * FROM edits QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, request_id DESC) = 1
)"""
