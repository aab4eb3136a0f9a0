"""Detect broken links and classify download failures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profilemill.operators.messages import parse_messages
from profilemill.operators.pictures import (
    attach_pictures,
    rebalance_files,
    fetch_linked_files,
    get_picture_sizes,
)
from profilemill.operators.responses import validate_responses
from profilemill.runtime import materialize
from profilemill.sources.picture_hosts import PictureHost


def find_broken_links(
    profiles: DataFrame, messages: DataFrame, host: PictureHost
) -> DataFrame:
    """Return each URL without a readable picture, with its error and how many profiles and messages reference it."""
    profile_urls = profiles.selectExpr("picture", "true AS stored")
    message_urls = parse_messages(messages, ("picture",)).selectExpr(
        "picture", "false AS stored"
    )
    url_counts = materialize(
        profile_urls.unionByName(message_urls)
        .filter("picture IS NOT NULL")
        .groupBy("picture")
        .agg(
            F.count_if("stored").alias("profiles"),
            F.count_if(~F.col("stored")).alias("messages"),
        )
    )
    checked = attach_pictures(
        url_counts,
        get_picture_sizes(rebalance_files(fetch_linked_files(url_counts, host))),
        row_key="picture",
    )
    return checked.filter("error IS NOT NULL").select(
        "picture", "error", "http_status", "profiles", "messages"
    )


def find_download_failures(
    responses: DataFrame, messages: DataFrame, host: PictureHost
) -> DataFrame:
    """Return `source, ref, url, http_status, cause` for every invalid response and unusable message picture.

    `failure` and `failure_text` give details when a live download got no response (see `sources.http.FetchResult`).
    """
    message_urls = materialize(
        parse_messages(messages, ("picture",)).select("msg_offset", "picture").dropna()
    )
    files = fetch_linked_files(message_urls, host).selectExpr(
        "*", "length(payload) AS size", "failure AS unanswered"
    )
    fetch_results = materialize(
        get_picture_sizes(rebalance_files(files)).withColumn(
            "answered", F.isnull("unanswered")
        )
    )
    cause = (
        F.when(F.col("answered"), _classify_response_failure(F.col("size")))
        .when(F.col("picture").rlike(r"(?i)\Ahttps?://"), "unreachable")
        .otherwise("bad_scheme")
    )
    picture_failures = (
        attach_pictures(message_urls, fetch_results, "msg_offset")
        .filter("error IS NOT NULL")
        .withColumn("cause", cause)
    )
    picture_failures = picture_failures.selectExpr(
        *(
            "'picture' AS source",
            "msg_offset AS ref",
            "picture AS url",
            "http_status",
            "cause",
        ),
        *("unanswered AS failure", "failure_text"),
    )

    detail_cols = [
        name for name in ("failure", "failure_text") if name in responses.columns
    ]
    invalid_responses = validate_responses(responses).filter("reason IS NOT NULL")
    profile_failures = invalid_responses.withColumn(
        "cause", _classify_response_failure(F.length("body"))
    ).selectExpr(
        "'profile' AS source", "request_id AS ref", "http_status", "cause", *detail_cols
    )
    return picture_failures.unionByName(profile_failures, allowMissingColumns=True)


def _classify_response_failure(size: Column) -> Column:
    return (
        F.when(size.isNull(), "no_answer")
        .when(F.col("http_status") >= 400, "http_error")
        .when(size == 0, "empty")
        .otherwise("bad_content")
    )
