"""DuckDB statements for the queries in `training`."""

TRAINING_SAMPLE = """
SELECT id, (row_number() OVER (ORDER BY md5(id), id))::INTEGER AS position, picture, gender
FROM stored_profiles QUALIFY position <= 150
"""
