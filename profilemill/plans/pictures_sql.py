"""DuckDB statements for the queries in `pictures`."""

FETCHED_PICTURES = """
SELECT id, picture, http_status, octet_length(payload) AS n_bytes, payload,
    CASE WHEN picture IS NULL THEN 'no_url' WHEN payload IS NULL THEN 'no_content' END AS error
FROM stored_profiles LEFT JOIN picture_files ON url = picture
"""
