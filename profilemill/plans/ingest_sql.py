"""DuckDB reference SQL for the queries in `ingest`."""

from profilemill.plans.shared_sql import (
    EDITABLE,
    EDITS_CTE,
    FIELDS,
    MESSAGES_CTE,
    format_each,
)
from profilemill.schemas import PROFILE_FIELDS

INGESTED_PROFILES = f"WITH {MESSAGES_CTE} SELECT id, {FIELDS} FROM last_messages"

MERGED_PROFILES = f"""
WITH {MESSAGES_CTE}
SELECT id, {EDITABLE} FROM last_messages LEFT JOIN (SELECT id, prediction FROM stored_profiles) USING (id)
UNION ALL
SELECT id, {EDITABLE} FROM stored_profiles ANTI JOIN valid USING (id)
"""

CHANGE_FEED = f"""
WITH {MESSAGES_CTE}
SELECT m.id, CASE WHEN s.id IS NULL THEN 'created' ELSE 'changed' END AS change, m.msg_offset,
    list_filter(
        [{format_each("CASE WHEN m.{0} IS DISTINCT FROM s.{0} THEN '{0}' END", sorted(PROFILE_FIELDS))}],
        lambda name: name IS NOT NULL
    ) AS changed_columns
FROM last_messages m LEFT JOIN stored_profiles s ON s.id = m.id
WHERE s.id IS NULL OR len(changed_columns) > 0
"""

PROFILE_VERSIONS = f"""
WITH {MESSAGES_CTE}, compared AS (
    SELECT *, [{FIELDS}] IS DISTINCT FROM lag([{FIELDS}]) OVER (PARTITION BY id ORDER BY msg_offset) AS is_new
    FROM valid
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY id ORDER BY msg_offset) AS version FROM compared
)
SELECT id, version, min(msg_offset) AS from_offset,
    lead(min(msg_offset)) OVER (PARTITION BY id ORDER BY version) AS to_offset, count(*) AS messages, {FIELDS}
FROM numbered GROUP BY id, version, {FIELDS}
"""

STALE_OVERWRITES = f"""
WITH {MESSAGES_CTE}, newest AS (
    SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at DESC, msg_offset DESC) = 1
)
SELECT id, w.msg_offset AS winner_offset, w.sent_at AS winner_sent_at,
    n.msg_offset AS newest_offset, n.sent_at AS newest_sent_at,
    {format_each("w.{0} IS DISTINCT FROM n.{0}", PROFILE_FIELDS, " OR ")} AS differs
FROM last_messages w JOIN newest n USING (id)
WHERE w.sent_at < n.sent_at
"""

LOOKUPS_AS_OF = f"""
WITH {MESSAGES_CTE}, {EDITS_CTE}, writes AS (
    SELECT *, 'stored' AS writer, '-infinity'::TIMESTAMP AS written_at, 0 AS serial FROM stored_profiles
    UNION ALL BY NAME
    SELECT id, {FIELDS}, 'message' AS writer, sent_at AS written_at, msg_offset AS serial FROM valid
    UNION ALL BY NAME
    SELECT id, {EDITABLE}, op, 'edit' AS writer, received_at AS written_at, request_id AS serial FROM edits
), lookups AS (
    SELECT DISTINCT request_id, lower(target_id) AS key, timezone('UTC', received_at) AS asked_at FROM lookup_requests
), seen AS (
    SELECT request_id, writer AS last_writer, op, id, {FIELDS},
        (first_value(CASE WHEN writer != 'message' THEN [prediction] END IGNORE NULLS) OVER back)[1] AS prediction
    FROM lookups JOIN writes ON id = key AND written_at <= asked_at
    WINDOW back AS (
        PARTITION BY request_id ORDER BY written_at DESC, writer = 'edit' DESC, serial DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
    )
    QUALIFY row_number() OVER back = 1
)
SELECT request_id, id IS NOT NULL AS found, last_writer, id, {EDITABLE}
FROM lookups LEFT JOIN (SELECT * FROM seen WHERE op IS DISTINCT FROM 'delete') USING (request_id)
"""

OVERWRITTEN_EDITS = f"""
WITH {MESSAGES_CTE}, {EDITS_CTE}
SELECT id, request_id, op, count(*) AS later_messages, min(sent_at) AS undone_at,
    first(msg_offset ORDER BY sent_at, msg_offset) AS undone_offset
FROM last_edits JOIN valid USING (id)
WHERE sent_at > received_at
GROUP BY id, request_id, op
"""
