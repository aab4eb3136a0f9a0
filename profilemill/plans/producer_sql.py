"""DuckDB statements for the queries in `producer`."""

from profilemill.plans.shared_sql import FIELDS, MESSAGES_CTE, UUID_PATTERN, format_each
from profilemill.schemas import INGEST_FIELDS, MESSAGE_FIELDS

_DOCUMENTS_CTE = """
pages AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.results') END AS results FROM api_responses
), documents AS (
    SELECT request_id, run_id, requested_at, element.key::INTEGER AS result_no, element.value AS doc,
        list_filter([
            'dob.date', 'email', 'gender', 'location.city', 'location.country', 'location.postcode',
            'location.state', 'location.street.name', 'location.street.number', 'login.username', 'login.uuid',
            'name.first', 'name.last', 'phone', 'picture.medium', 'registered.date'
        ], lambda path: NOT json_exists(element.value, '$.' || path)) AS missing_paths
    FROM pages, json_each(CASE WHEN json_type(results) = 'ARRAY' THEN results END) AS element
), flat AS (
    SELECT request_id, run_id, requested_at, result_no,
        doc ->> '$.login.uuid' AS id,
        doc ->> '$.name.first' AS firstname,
        doc ->> '$.name.last' AS lastname,
        doc ->> '$.gender' AS gender,
        coalesce(doc ->> '$.location.street.number', 'None') || ' '
            || coalesce(doc ->> '$.location.street.name', 'None')
            || coalesce(doc ->> '$.location.city', 'None') || ', '
            || coalesce(doc ->> '$.location.state', 'None') || ', '
            || coalesce(doc ->> '$.location.country', 'None') AS address,
        doc ->> '$.location.postcode' AS postcode,
        doc ->> '$.email' AS email,
        doc ->> '$.login.username' AS username,
        doc ->> '$.dob.date' AS dob,
        doc ->> '$.registered.date' AS registrationdate,
        doc ->> '$.phone' AS phone,
        doc ->> '$.picture.medium' AS picture
    FROM documents WHERE len(missing_paths) = 0
), published AS (
    SELECT * FROM flat WHERE result_no = 0
)"""

PUBLISHED_PROFILES = f"WITH {_DOCUMENTS_CTE} SELECT request_id, {', '.join(MESSAGE_FIELDS)} FROM published"

FLAT_PAGES = f"WITH {_DOCUMENTS_CTE} SELECT request_id, result_no, {', '.join(MESSAGE_FIELDS)} FROM flat"

SKIPPED_RESPONSES = f"""
WITH {_DOCUMENTS_CTE}
SELECT request_id, http_status,
    CASE WHEN body IS NULL THEN 'no_body' WHEN NOT json_valid(body) THEN 'bad_json'
        WHEN missing_paths IS NULL THEN 'no_result' ELSE 'missing_field' END AS reason,
    coalesce(missing_paths, []) AS missing_paths
FROM api_responses LEFT JOIN (SELECT * FROM documents WHERE result_no = 0) USING (request_id)
WHERE request_id NOT IN (SELECT request_id FROM published)
"""

POLLED_PROFILE_TABLE = f"""
WITH {_DOCUMENTS_CTE}
SELECT lower(id) AS id, {FIELDS} FROM published WHERE regexp_full_match(id, {UUID_PATTERN})
QUALIFY row_number() OVER (PARTITION BY lower(id) ORDER BY requested_at DESC, request_id DESC) = 1
"""

UNDELIVERED_PROFILES = f"""
WITH {_DOCUMENTS_CTE}, {MESSAGES_CTE}
SELECT request_id, run_id, id, EXISTS (SELECT 1 FROM messages m WHERE m.id = p.id) AS id_seen
FROM published p
WHERE id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM messages m WHERE {format_each("m.{0} IS NOT DISTINCT FROM p.{0}", INGEST_FIELDS, " AND ")})
"""

POLL_RUNS = f"""
WITH {_DOCUMENTS_CTE}
SELECT r.run_id, timezone('UTC', min(r.requested_at)) AS first_at, timezone('UTC', max(r.requested_at)) AS last_at,
    count(*) AS responses, count(p.request_id) AS published, count(*) - count(p.request_id) AS skipped,
    count(DISTINCT lower(p.id)) AS distinct_ids, avg(r.elapsed_ms) AS mean_elapsed_ms
FROM api_responses r LEFT JOIN published p ON p.request_id = r.request_id
GROUP BY r.run_id
"""
