"""Tests for URL rules, using handwritten cases and brute-force matching. All URLs are synthetic."""

import random
import re

from ledgerspark.llm import queries, sql
from ledgerspark.llm.url_filter import apply_url_rules
from tests.llm.support import assert_query_matches_sql
from tests.support import get_final_plan, collect_sorted_rows

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"


def test_longest_matching_rule_takes_precedence(spark, staged_plans):
    rules = [
        ("test", "/", "block"),
        ("Good.test", "/en/", "allow"),
        ("good.test", "/en/ad", "block"),
        ("any.example", None, "block"),
        ("tie.example", "/", "allow"),
        ("tie.example", "/", "block"),
        (None, "/", "block"),
        ("", "", "block"),
        ("example", "/", None),
    ]
    cases = [
        (
            "https://WWW.Good.test/en/a?x=/ad#y",
            "www.good.test",
            "/en/a",
            "good.test/en/",
            "allow",
        ),
        (
            "http://good.test/en/adverts/1",
            "good.test",
            "/en/adverts/1",
            "good.test/en/ad",
            "block",
        ),
        ("http://good.test/EN/", "good.test", "/EN/", "test/", "block"),
        ("http://notgood.test/en/", "notgood.test", "/en/", "test/", "block"),
        ("http://good.test?next=http://a.test/", "good.test", "", None, "allow"),
        ("ftp://É.any.example", "É.any.example", "", "any.example", "block"),
        (
            "://tie.example/" + "a/" * 50_000,
            "tie.example",
            "/" + "a/" * 50_000,
            "tie.example/",
            "block",
        ),
        ("http://other.example/", "other.example", "/", None, "allow"),
        ("good.test/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = spark.createDataFrame(
        [(page_id, url) for page_id, (url, *_) in enumerate(cases)] * 2, PAGES
    )
    result = apply_url_rules(
        pages_df.selectExpr("*", "1 AS host", "2 AS _value"),
        spark.createDataFrame(rules, RULES),
    )
    expected = [
        (page_id, *case, 2) for page_id, case in enumerate(cases) for _ in range(2)
    ]
    assert (
        collect_sorted_rows(
            result, "page_id", "url", "host", "path", "rule", "verdict", "_value"
        )
        == expected
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        " ".join([*staged_plans, get_final_plan(result)]),
    )


def test_hash_prefix_collisions_do_not_affect_results(spark):
    rng = random.Random(4)

    def generate_address(max_length: int) -> tuple[str, str]:
        host = ".".join(rng.choices("abcde", k=rng.randint(2, max_length)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, max_length)))

    rules = {generate_address(4): rng.choice(["allow", "block"]) for _ in range(400)}
    addresses = [generate_address(6) for _ in range(400)]
    expected = []
    for page_id, (host, path) in enumerate(addresses):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        expected.append(
            (
                page_id,
                longest_match and "".join(longest_match),
                rules.get(longest_match, "block"),
            )
        )
    pages_df = spark.createDataFrame(
        [(n, f"http://{host}{path}") for n, (host, path) in enumerate(addresses)], PAGES
    )
    rules_df = spark.createDataFrame(
        [(*rule, verdict) for rule, verdict in rules.items()], RULES
    )
    assert (
        collect_sorted_rows(
            apply_url_rules(pages_df, rules_df, "block", prefix_bytes=1),
            "page_id",
            "rule",
            "verdict",
        )
        == expected
    )


def test_empty_tables(spark):
    empty_rules_df = spark.createDataFrame([], RULES)
    assert (
        apply_url_rules(spark.createDataFrame([], PAGES), empty_rules_df).collect()
        == []
    )
    assert collect_sorted_rows(
        apply_url_rules(
            spark.createDataFrame([(None, "a://b/")], PAGES), empty_rules_df
        ),
        "verdict",
    ) == [("allow",)]


def test_query_matches_reference_sql(spark):
    assert_query_matches_sql(spark, queries.url_verdicts, sql.URL_VERDICTS)
