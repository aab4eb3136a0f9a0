"""DuckDB reference SQL for the queries in `editor`."""

from profilemill.plans.shared_sql import EDITABLE, EDITS_CTE, format_each
from profilemill.schemas import EDITABLE_FIELDS

PROFILE_LISTING = f"""SELECT id, {format_each("coalesce({0}, '') AS {0}", EDITABLE_FIELDS)} FROM stored_profiles"""

LOOKUP_RESULTS = f"""
SELECT DISTINCT request_id, target_id, id IS NOT NULL AS found, id, {EDITABLE}
FROM lookup_requests LEFT JOIN ({PROFILE_LISTING}) ON id = lower(target_id)
"""

UPDATED_PROFILES = f"""
WITH {EDITS_CTE}, updates AS (
    SELECT * FROM edits WHERE op = 'update'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, request_id DESC) = 1
)
SELECT id, {EDITABLE} FROM updates
UNION ALL
SELECT id, {EDITABLE} FROM stored_profiles ANTI JOIN updates USING (id)
"""

REMAINING_PROFILES = f"""
SELECT id, {EDITABLE} FROM stored_profiles ANTI JOIN edit_requests ON op = 'delete' AND id = lower(target_id)
"""

COLUMN_COMPLETENESS = format_each(
    """
    SELECT '{0}' AS column_name, count(*) FILTER ({0} IS NULL) AS nulls,
        count(*) FILTER (trim({0}, ' ') = '') AS blanks, count(*) FILTER (trim({0}, ' ') != '') AS filled,
        count(DISTINCT {0}) FILTER (trim({0}, ' ') != '') AS distinct_values, max(length({0}))::INTEGER AS max_length
    FROM stored_profiles
    """,
    EDITABLE_FIELDS,
    "UNION ALL",
)

REGISTRATIONS = """
SELECT CASE WHEN contains(address, ', ') AND NOT ends_with(address, ', ') THEN string_split(address, ', ')[-1]
        ELSE 'unknown' END AS country,
    CASE WHEN regexp_matches(registrationdate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND registrationdate NOT LIKE '0000%'
            AND try_cast(registrationdate[:10] AS DATE) IS NOT NULL THEN registrationdate[:7]
        ELSE 'unknown' END AS month,
    count(*) AS profiles, count(*) FILTER (lower(gender) = 'male') AS male,
    count(*) FILTER (lower(gender) = 'female') AS female,
    count(*) FILTER (gender IS NULL OR lower(gender) NOT IN ('male', 'female')) AS other
FROM stored_profiles GROUP BY ALL
"""

DUPLICATE_GROUPS = """
WITH RECURSIVE contacts AS (
    SELECT id, 'email' AS kind, lower(trim(email, ' ')) AS value FROM stored_profiles
    UNION ALL
    SELECT id, 'phone', regexp_replace(phone, '[^0-9]', '', 'g') FROM stored_profiles
), links AS (
    SELECT id AS a, min(id) OVER (PARTITION BY kind, value) AS b FROM contacts WHERE value != ''
), reached AS (
    SELECT id, id AS origin FROM stored_profiles
    UNION
    SELECT b, origin FROM reached JOIN (SELECT a, b FROM links UNION SELECT b, a FROM links) ON a = id AND origin < b
)
SELECT id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size FROM reached GROUP BY id
"""
