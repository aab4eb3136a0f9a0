"""Flatten profile API responses into profile records and compute API health metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profilemill.functions.ids import fingerprint
from profilemill.functions.json_text import (
    STRICT_JSON_OPTIONS,
    evaluate_once,
    with_is_json,
    with_parsed_json,
)
from profilemill.functions.text import format_address
from profilemill.functions.times import utc_day
from profilemill.operators.messages import decode_messages, encode_messages
from profilemill.operators.skew import lookup_join
from profilemill.runtime import PARSE_TASK_BYTES, materialize, repartition_small_input
from profilemill.schemas import INGEST_FIELDS, MESSAGE_FIELDS

# JSON path of each message field in a profile document, followed by the address components in order.
FIELD_PATHS = {
    "id": "login.uuid",
    "firstname": "name.first",
    "lastname": "name.last",
    "gender": "gender",
    "postcode": "location.postcode",
    "email": "email",
    "username": "login.username",
    "dob": "dob.date",
    "registrationdate": "registered.date",
    "phone": "phone",
    "picture": "picture.medium",
}
ADDRESS_PATHS = (
    "location.street.number",
    "location.street.name",
    "location.city",
    "location.state",
    "location.country",
)
REQUIRED_PATHS = sorted([*FIELD_PATHS.values(), *ADDRESS_PATHS])

SKIPPED_RESPONSE_SCHEMA = "request_id bigint, http_status int, reason string, missing_paths array<string>, body string"


def _build_document_schema(paths: list[str], leaf_type: str) -> str:
    """Build a nested struct type whose leaf fields are exactly the given dotted paths."""
    if paths == [""]:
        return leaf_type
    children: dict[str, list[str]] = {}
    for path in paths:
        name, _, subpath = path.partition(".")
        children.setdefault(name, []).append(subpath)
    fields = (
        f"{name}: {_build_document_schema(subpaths, leaf_type)}"
        for name, subpaths in children.items()
    )
    return f"struct<{', '.join(fields)}>"


def _with_documents(responses: DataFrame) -> DataFrame:
    """Add `documents`: each element of the body's `results` as a JSON string, or null if there is no such array."""
    body = F.col("body")
    raw_results = F.col("_page.results")
    # Parsed as text, a double-encoded document looks like an object. Check types only in the rare bodies with escaped quotes.
    variants = F.when(
        body.contains('\\"'),
        F.try_variant_get(F.try_parse_json(body), "$.results", "array<variant>"),
    )
    non_strings = F.zip_with(
        raw_results,
        variants,
        lambda text, value: F.when(F.schema_of_variant(value) != "STRING", text),
    )
    pages = with_parsed_json(
        repartition_small_input(responses, PARSE_TASK_BYTES),
        "_page",
        body,
        "results array<string>",
    )
    return pages.withColumn("documents", F.coalesce(non_strings, raw_results)).drop(
        "_page"
    )


def _flatten(documents: DataFrame, before_city: str) -> DataFrame:
    """Parse the `document` column and add the message fields and `missing_paths`."""
    strings = F.from_json(
        "document",
        _build_document_schema(REQUIRED_PATHS, "string"),
        STRICT_JSON_OPTIONS,
    )
    # Unlike strings, variants distinguish missing fields from explicit nulls. Few documents need this second parse.
    has_null = F.expr(" OR ".join(f"_text.{path} IS NULL" for path in REQUIRED_PATHS))
    variants = F.when(
        has_null,
        F.from_json(
            "document",
            _build_document_schema(REQUIRED_PATHS, "variant"),
            STRICT_JSON_OPTIONS,
        ),
    )
    missing_exprs = (
        f"IF(_text.{path} IS NULL AND _variant.{path} IS NULL, '{path}', NULL)"
        for path in REQUIRED_PATHS
    )
    columns = {name: F.col(f"_text.{path}") for name, path in FIELD_PATHS.items()}
    columns["address"] = format_address(
        *[F.col(f"_text.{path}") for path in ADDRESS_PATHS], before_city
    )
    columns["missing_paths"] = F.expr(
        f"array_compact(array({', '.join(missing_exprs)}))"
    )
    return (
        documents.withColumn("_text", evaluate_once(strings))
        .withColumn("_variant", evaluate_once(variants))
        .withColumns(columns)
        .drop("_text", "_variant")
    )


def validate_responses(responses: DataFrame, before_city: str = "") -> DataFrame:
    """Flatten the first profile of each response, adding the message fields, `reason` and `missing_paths`.

    `reason` is null if the profile can be published. Otherwise it is `no_body`, `bad_json`, `no_result`
    or `missing_field`. Explicit null values are valid, and the HTTP status is ignored.
    """
    first_results = _with_documents(responses).selectExpr(
        "* EXCEPT (documents)",
        "get(documents, 0) AS document",
        "coalesce(array_size(documents), 0) AS results",
    )
    has_result = F.col("results") > 0
    # Reparse only the bodies without results, to check whether they are valid JSON.
    checked = with_is_json(first_results, "is_json", F.when(~has_result, F.col("body")))
    reason = (
        F.when(F.isnull("body"), "no_body")
        .when(F.col("is_json"), "no_result")
        .when(~has_result, "bad_json")
        .when(F.size("missing_paths") > 0, "missing_field")
    )
    missing_paths = F.when(has_result, F.col("missing_paths")).otherwise(F.array())
    flattened = _flatten(checked, before_city)
    return flattened.withColumns(
        {"reason": reason, "missing_paths": missing_paths}
    ).drop("results", "is_json")


def flatten_pages(responses: DataFrame, before_city: str = "") -> DataFrame:
    """Return all complete profiles in each response, with their zero-based position in the page as `result_no`."""
    elements = F.posexplode("documents").alias("result_no", "document")
    flattened = _flatten(
        _with_documents(responses).select("request_id", elements), before_city
    )
    return flattened.filter("size(missing_paths) = 0").select(
        "request_id", "result_no", *MESSAGE_FIELDS
    )


def prepare_publishing(responses: DataFrame, before_city: str = "") -> DataFrame:
    """Return one row per response: a message if `reason` is null, otherwise a skipped-response record."""
    validated = validate_responses(responses, before_city)
    encoded = encode_messages(
        validated, postcode_is_json=~_postcode_is_text(F.col("document"))
    )
    return encoded.selectExpr(
        *(
            "request_id AS msg_offset",
            "msg_key",
            "msg_value",
            "requested_at AS sent_at",
        ),
        *(
            "request_id",
            "http_status",
            "reason",
            "missing_paths",
            "IF(reason IS NULL, NULL, body) AS body",
        ),
    )


def _postcode_is_text(document: Column) -> Column:
    """Detect a string postcode by its opening quote in compact JSON. Parse only if the key is missing or repeated."""
    parsed = F.from_json(
        document, "location struct<postcode: variant>", STRICT_JSON_OPTIONS
    )["location"]["postcode"]
    needs_parsing = F.regexp_count(document, F.lit('"postcode":')) != 1
    is_quoted = document.contains('"postcode":"')
    return F.when(
        needs_parsing, F.schema_of_variant(parsed).eqNullSafe("STRING")
    ).otherwise(is_quoted)


def with_profile_ids(responses: DataFrame, output_col: str) -> DataFrame:
    """Add `output_col` with the distinct lowercase ids in each response, including those of incomplete profiles."""

    def extract_profile_id(document: Column) -> Column:
        return F.lower(
            F.from_json(document, "login struct<uuid: string>", STRICT_JSON_OPTIONS)[
                "login"
            ]["uuid"]
        )

    ids = F.array_distinct(
        F.array_compact(F.transform("documents", extract_profile_id))
    )
    return _with_documents(responses).withColumn(output_col, ids).drop("documents")


def select_skipped_responses(validated: DataFrame) -> DataFrame:
    """Return skipped responses with their reason and raw body, matching `SKIPPED_RESPONSE_SCHEMA`."""
    return validated.filter("reason IS NOT NULL").select(
        "request_id", "http_status", "reason", "missing_paths", "body"
    )


def find_undelivered_profiles(responses: DataFrame, messages: DataFrame) -> DataFrame:
    """Return accepted profiles with no matching message, flagging whether their id appears in the topic."""
    content_hash = fingerprint(INGEST_FIELDS).alias("content")
    accepted = validate_responses(responses).filter("reason IS NULL AND id IS NOT NULL")
    polled = materialize(accepted.select("request_id", "run_id", "id", content_hash))
    sent = materialize(decode_messages(messages).select("id", content_hash).distinct())
    undelivered = lookup_join(
        polled, sent.select("content"), ["content"], "request_id", "left_anti"
    )
    sent_ids = sent.select("id").distinct().withColumn("seen", F.lit(True))
    return lookup_join(undelivered, sent_ids, ["id"], "request_id").selectExpr(
        "request_id", "run_id", "id", "seen IS NOT NULL AS id_seen"
    )


def summarize_runs(responses: DataFrame) -> DataFrame:
    """Return the time range, response counts and mean latency of each polling run."""
    runs = validate_responses(responses).groupBy("run_id")
    return runs.agg(
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
        F.count("*").alias("responses"),
        F.count_if(F.isnull("reason")).alias("published"),
        F.count("reason").alias("skipped"),
        F.count_distinct(F.when(F.isnull("reason"), F.lower("id"))).alias(
            "distinct_ids"
        ),
        F.avg("elapsed_ms").alias("mean_elapsed_ms"),
    )


def compute_daily_latency(responses: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute p50, p95 and p99 latency per UTC day, with a relative rank error of at most 1/`accuracy`."""
    daily_stats = responses.groupBy(utc_day("requested_at").alias("day")).agg(
        F.count("*").alias("responses"),
        F.count("elapsed_ms").alias("timed"),
        F.percentile_approx("elapsed_ms", [0.5, 0.95, 0.99], accuracy).alias("ms"),
    )
    return daily_stats.selectExpr(
        "day",
        "responses",
        "timed",
        "ms[0] AS p50_ms",
        "ms[1] AS p95_ms",
        "ms[2] AS p99_ms",
    )
