"""Field lists and schema definitions for the records exchanged between jobs."""

# JSON fields of a message, in the order the producer writes them.
MESSAGE_FIELDS = (
    "id",
    "firstname",
    "lastname",
    "gender",
    "address",
    "postcode",
    "email",
    "username",
    "dob",
    "registrationdate",
    "phone",
    "picture",
)

# Columns of the profile table.
TABLE_COLUMNS = (
    "id",
    "firstname",
    "lastname",
    "gender",
    "prediction",
    "address",
    "postcode",
    "email",
    "username",
    "registrationdate",
    "phone",
    "picture",
)

# Message fields read by each consumer.
INGEST_FIELDS = tuple(name for name in MESSAGE_FIELDS if name in TABLE_COLUMNS)
SCORING_FIELDS = ("id", "firstname", "lastname", "gender", "picture")

# Non-key columns written by messages and edits, respectively. Edits also write `prediction`.
PROFILE_FIELDS = INGEST_FIELDS[1:]
EDITABLE_FIELDS = TABLE_COLUMNS[1:]


def build_string_schema(names: tuple[str, ...]) -> str:
    """Build a DDL schema with one string column per name."""
    return ", ".join(f"{name} string" for name in names)


API_RESPONSES = "request_id bigint, run_id bigint, requested_at timestamp, http_status int, elapsed_ms int, body string"
MESSAGES = "msg_offset bigint, msg_key binary, msg_value binary, sent_at timestamp"
PROFILES = build_string_schema(TABLE_COLUMNS)
LOOKUP_REQUESTS = "request_id bigint, received_at timestamp, target_id string"
EDIT_REQUESTS = f"{LOOKUP_REQUESTS}, op string, form struct<{PROFILES}>"
MESSAGE_REPAIRS = "repair_id bigint, msg_offset bigint, new_value binary"
PICTURE_FILES = "url string, http_status int, payload binary"
SCORE_REQUESTS = "request_id bigint, url string"
MODEL_LAYERS = "layer string, shape array<int>, kernel array<float>, bias array<float>"
FEATURE_VECTORS = "vec_id bigint, embedding array<float>"
VECTOR_LINES = "line_no bigint, line_text string"
WORD_VECTORS = "word string, line_no bigint, vector array<float>"
WORD_QUERIES = "query_id bigint, word string"
