"""URL filtering with allow and block rules, using only DataFrame functions.

Each rule is indexed by its rarest literal token. URLs are joined to this inverted index on their tokens, and
regexes are evaluated only for the candidate rules, which avoids a cross join of URLs and rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profilemill.llm.batches import sanitize_text
from profilemill.operators.skew import lookup_join, prefilter_by_keys, salted_join
from profilemill.runtime import materialize

RULE_SCHEMA = "host string, path string, verdict string"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Added to every URL's tokens. Rules without a literal token are indexed under it.
_WILDCARD_TOKEN = ""


def judge_urls(
    pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow"
) -> DataFrame:
    """Add `host`, `path`, the best matching `rule` and its `verdict` (`default` if none matches) to every row.

    `rules` has `host, path, verdict`. A rule matches its host and all subdomains when its path is a prefix of the
    URL's path. `*` matches any characters, and a null or empty host matches every host. The longest rule takes
    precedence, then `block` over `allow`, then the last in sort order. Rules with a null verdict are ignored.

    The host follows the first `://` and is ASCII-lowercased. A null URL or one without `://` has an empty host
    and path. Duplicate rows are preserved, and the four output columns overwrite any of the same name.
    """
    host, path = (
        F.regexp_extract(sanitize_text(url_col), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed_pages = pages.withColumns({"host": _ascii_lower(host), "path": path}).drop(
        "rule", "verdict"
    )
    distinct_urls = materialize(parsed_pages.select("host", "path").distinct())
    matches = find_candidate_rules(distinct_urls, rules).filter(
        F.regexp_like(F.concat("host", "path"), F.col("pattern"))
    )
    best_match = F.max(F.struct(F.length("rule"), "verdict", "rule")).alias("winner")
    verdicts = (
        matches.groupBy("host", "path")
        .agg(best_match)
        .select("host", "path", "winner.rule", "winner.verdict")
    )
    row_key = F.xxhash64(F.to_json(F.struct("*")))
    # Force a sort-merge join: verdicts grow with the URL count, but compress well enough to look broadcastable.
    joined = salted_join(
        parsed_pages, verdicts.hint("merge"), ["host", "path"], row_key
    )
    return joined.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def find_candidate_rules(distinct_urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each distinct `host, path` to the `rule, pattern, verdict` of rules indexed under one of its tokens."""
    token_array = F.array_append(
        _tokenize_url(F.col("host"), F.col("path")), _WILDCARD_TOKEN
    )
    url_tokens = distinct_urls.select(
        "host", "path", F.explode(token_array).alias("token")
    )
    rule_index = materialize(build_rule_index(rules, url_tokens.select("token")))
    return lookup_join(
        url_tokens, rule_index, ["token"], F.concat("host", "path"), "inner"
    )


def build_rule_index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return `rule, pattern, verdict, token`, choosing each rule's rarest token by URL count, then rule count."""
    host = _ascii_lower(sanitize_text("host"))
    path = sanitize_text("path")
    host_pattern = F.when(host == "", "[^/]*").otherwise(
        F.concat(F.lit(r"(?:[^/]*\.)?"), _glob_to_regex(host, "[^/]*"))
    )
    literal_tokens = F.filter(
        _tokenize_url(host, path), lambda token: ~token.contains("*")
    )
    rule_tokens = rules.filter("verdict IS NOT NULL").select(
        F.concat(host, path).alias("rule"),
        F.concat(
            F.lit(r"(?s)\A"),
            host_pattern,
            F.lit(r"(?=/|\z)"),
            _glob_to_regex(path, ".*"),
        ).alias("pattern"),
        "verdict",
        F.explode_outer(literal_tokens).alias("token"),
    )
    rule_tokens = rule_tokens.fillna(_WILDCARD_TOKEN, "token")
    url_counts = (
        prefilter_by_keys(url_tokens, rule_tokens.select("token"))
        .groupBy("token")
        .agg(F.count("*").alias("urls"))
    )
    token_counts = (
        rule_tokens.groupBy("token")
        .agg(F.count("*").alias("rules"))
        .join(url_counts, "token", "left")
        .fillna(0)
    )
    rarest_token = F.min(F.struct("urls", "rules", "token"))["token"].alias("token")
    return (
        lookup_join(rule_tokens, materialize(token_counts), ["token"], "rule")
        .groupBy("rule", "pattern", "verdict")
        .agg(rarest_token)
    )


def _tokenize_url(host: Column, path: Column) -> Column:
    """Return the host labels and slash-terminated path segments.

    An unterminated final segment is excluded because a rule may match only a prefix of it.
    """
    labels = F.regexp_extract_all(host, F.lit(r"[^.]+"), 0)
    return F.array_union(labels, F.regexp_extract_all(path, F.lit(r"/[^/]++(?=/)"), 0))


def _glob_to_regex(glob: Column, wildcard_regex: str) -> Column:
    escaped = F.regexp_replace(glob, r"[\p{Punct}&&[^*]]", r"\\$0")
    return F.replace(escaped, F.lit("*"), F.lit(wildcard_regex))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
