"""DuckDB statements for the queries in `vectors`."""

_VOCABULARY_CTE = r"""
split_lines AS (
    SELECT line_no, string_split(rtrim(line_text, ' ' || chr(9) || chr(13)), ' ') AS pieces FROM vector_lines
), checked AS (
    SELECT line_no, pieces, pieces[1] AS word, (len(pieces) - 1)::INTEGER AS n_values,
        CASE WHEN word = '' THEN 'no_word' WHEN n_values != 25 THEN 'wrong_length'
            WHEN len(list_filter(pieces[2:], lambda piece:
                regexp_full_match(piece, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(try_cast(piece AS FLOAT)))) < 25 THEN 'bad_number' END AS reason
    FROM split_lines
), vocabulary AS (
    SELECT word, line_no, try_cast(pieces[2:] AS FLOAT[]) AS vector FROM checked WHERE reason IS NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY word)
), directed AS (
    SELECT word, vector::DOUBLE[] AS vector FROM vocabulary WHERE list_max(vector) > 0 OR list_min(vector) < 0
)"""

_NEAREST = """
SELECT word, (row_number() OVER (PARTITION BY word ORDER BY round(similarity, 9) DESC, neighbor))::INTEGER AS rank,
    neighbor, similarity
FROM (
    SELECT q.word, c.word AS neighbor, list_cosine_similarity(q.vector, c.vector) AS similarity
    FROM {queries} q JOIN {candidates} c ON c.word != q.word
)
QUALIFY rank <= 10
"""

WORD_VECTORS = f"WITH {_VOCABULARY_CTE} SELECT word, line_no, vector FROM vocabulary"

REJECTED_LINES = f"""
WITH {_VOCABULARY_CTE}
SELECT line_no, word, n_values, coalesce(reason, 'repeated_word') AS reason
FROM checked ANTI JOIN vocabulary USING (line_no)
"""

QUERY_VECTORS = f"""
WITH {_VOCABULARY_CTE}
SELECT query_id, word, vector IS NOT NULL AS found, vector FROM word_queries LEFT JOIN vocabulary USING (word)
"""

FIRST_NAME_VECTORS = f"""
WITH {_VOCABULARY_CTE}
SELECT id, lower(trim(firstname, ' ')) AS name, vector IS NOT NULL AS found, vector
FROM stored_profiles LEFT JOIN vocabulary ON word = lower(trim(firstname, ' '))
"""

NEAREST_WORDS = f"""
WITH {_VOCABULARY_CTE}, asked AS (SELECT * FROM directed SEMI JOIN word_queries USING (word))
{_NEAREST.format(queries="asked", candidates="directed")}
"""

NEAREST_FIRST_NAMES = f"""
WITH {_VOCABULARY_CTE}, in_use AS (SELECT * FROM directed SEMI JOIN stored_profiles ON word = lower(trim(firstname, ' ')))
SELECT word AS name, rank, neighbor, similarity FROM ({_NEAREST.format(queries="in_use", candidates="in_use")})
"""
