import duckdb
import pytest

from profilemill.llm import queries, queries_sql
from profilemill.llm.url_filter import RULE_SCHEMA, find_candidate_rules, judge_urls
from profilemill.runtime import create_small_dataframe
from tests.support.rows import assert_same_table, collect_sorted_tuples

URLS = [
    *(
        None,
        "",
        "example.net/en/",
        "://",
        "http://net",
        "http://net/",
        "http://internet/",
        "http://a.net?x=/",
    ),
    *(
        "HTTP://WWW.Example.NET/en/x",
        "http://example.net/EN/",
        "http://example.net/en",
        "http://myexample.net/en/",
    ),
    *(
        "http://example.net:80/en/",
        "http://É.İ.org/fr/#a",
        "http://a.org/x/fr/",
        "http://a.com/x.example.com/de/",
    ),
    *(
        "a://b.net/c://d.org/fr/",
        "http://a\n.net/\n",
        "http://exampleXcom/de/",
        "http://a.net/" + "x/" * 50_000,
    ),
]


def pages(spark, rows):
    return create_small_dataframe(
        spark,
        ((page_id, url, 1, 2) for page_id, url in rows),
        "page_id long, url string, rule int, host int",
    )


@pytest.mark.parametrize("large", [False, True])
def test_edge_case_urls_match_reference_sql(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    pages_df = pages(spark, enumerate(URLS))
    verdicts_df = judge_urls(
        pages_df, create_small_dataframe(spark, queries.URL_RULES, RULE_SCHEMA)
    )
    expected = (
        duckdb.connect()
        .register("pages", pages_df.toArrow())
        .sql(queries_sql.URL_VERDICTS)
        .to_arrow_table()
    )
    assert_same_table(verdicts_df.select(expected.column_names).toArrow(), expected)


def test_url_verdicts_query_matches_reference_sql(spark, data_dir):
    connection = duckdb.connect().register(
        "pages", queries.read_table(spark, data_dir, "pages").toArrow()
    )
    expected = connection.sql(queries_sql.URL_VERDICTS).to_arrow_table()
    assert_same_table(queries.url_verdicts(spark, data_dir).toArrow(), expected)


def test_handles_wildcards_ties_and_rules_without_literal_tokens(spark):
    rules = [
        ("*casino*", "", "block"),
        (None, "/*/a+b.", "block"),
        ("a.org", "/x", "allow"),
        ("a.org", "/x", "block"),
        ("a.org", "/x", "block"),
        ("b.org", None, None),
    ]
    cases = {
        "http://my-casino7.com/": ("*casino*", "block"),
        "http://a.com/casino": (None, "allow"),
        "http://c.com/1/2/a+b.js": ("/*/a+b.", "block"),
        "http://c.com/1/aab.js": (None, "allow"),
        "http://a.org/xyz": ("a.org/x", "block"),
        "http://b.org/": (None, "allow"),
    }
    verdicts_df = judge_urls(
        pages(spark, enumerate(cases)),
        create_small_dataframe(spark, rules, RULE_SCHEMA),
    )
    assert {
        url: (rule, verdict)
        for url, rule, verdict in collect_sorted_tuples(
            verdicts_df, "url", "rule", "verdict"
        )
    } == cases


def test_candidate_rules_are_looked_up_by_rare_tokens(spark):
    rules = spark.range(2000).selectExpr(
        "concat('s', id, '.example.com') AS host", "'/en/' AS path", "'block' verdict"
    )
    assert (
        find_candidate_rules(
            rules.filter("hash(host) % 2 = 0").drop("verdict"), rules
        ).count()
        < 1100
    )


def test_handles_duplicate_rows_and_empty_inputs(spark):
    duplicate_pages = pages(spark, [(None, "x://net/")] * 3)
    rules = create_small_dataframe(spark, queries.URL_RULES, RULE_SCHEMA)
    assert (
        collect_sorted_tuples(judge_urls(duplicate_pages, rules), "verdict")
        == [("block",)] * 3
    )
    assert (
        collect_sorted_tuples(
            judge_urls(duplicate_pages, rules.limit(0)), "rule", "verdict"
        )
        == [(None, "allow")] * 3
    )
    assert judge_urls(duplicate_pages.limit(0), rules).count() == 0
