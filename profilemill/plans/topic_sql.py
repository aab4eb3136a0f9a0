"""DuckDB statements for the queries in `topic`."""

from profilemill.plans.shared_sql import FIELDS, MESSAGES_CTE, UUID_PATTERN
from profilemill.schemas import INGEST_FIELDS, SCORING_FIELDS

DECODED_MESSAGES = f"WITH {MESSAGES_CTE} SELECT msg_offset, id, {FIELDS} FROM messages WHERE id IS NOT NULL"

DEAD_LETTERS = f"""
WITH {MESSAGES_CTE}
SELECT msg_offset,
    CASE WHEN msg_value IS NULL THEN 'no_value' WHEN NOT is_object THEN 'bad_json'
        WHEN id IS NULL THEN 'no_id' ELSE 'bad_id' END AS reason,
    id, msg_value
FROM messages WHERE msg_offset NOT IN (SELECT msg_offset FROM valid)
"""

OFFSET_GAPS = """
SELECT lag(msg_offset) OVER arrival + 1 AS first_missing, msg_offset - 1 AS last_missing,
    last_missing - first_missing + 1 AS missing,
    timezone('UTC', lag(sent_at) OVER arrival) AS sent_before, timezone('UTC', sent_at) AS sent_after
FROM profile_messages
WINDOW arrival AS (ORDER BY msg_offset)
QUALIFY missing > 0
"""

SCHEMA_DRIFT = f"""
WITH {MESSAGES_CTE}
SELECT key AS json_key,
    CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(type) END AS json_type,
    count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    key IN {INGEST_FIELDS} AS read_by_ingest, key IN {SCORING_FIELDS} AS read_by_scoring
FROM message_entries GROUP BY ALL
"""

DEDUPLICATED_MESSAGES = f"""
WITH {MESSAGES_CTE}
SELECT min(msg_offset) AS msg_offset, id, sent_at, msg_value FROM valid GROUP BY id, sent_at, msg_value
"""

HOURLY_COUNTS = f"""
WITH {MESSAGES_CTE}
SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS messages,
    count(*) FILTER (regexp_full_match(id, {UUID_PATTERN})) AS accepted, count(*) FILTER (id IS NULL) AS no_id,
    count(*) FILTER (NOT regexp_full_match(id, {UUID_PATTERN})) AS bad_id,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM messages GROUP BY ALL
"""

WRITE_BURSTS = f"""
WITH {MESSAGES_CTE}, paused AS (
    SELECT id, sent_at, sent_at >= lag(sent_at) OVER (PARTITION BY id ORDER BY sent_at) + INTERVAL 30 MINUTE AS pause
    FROM valid
), numbered AS (
    SELECT *, count(*) FILTER (pause) OVER (PARTITION BY id ORDER BY sent_at) AS burst FROM paused
)
SELECT id, min(sent_at) AS first_at, max(sent_at) AS last_at, count(*) AS messages
FROM numbered GROUP BY id, burst HAVING count(*) > 1
"""
