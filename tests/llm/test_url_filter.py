"""Tests for URL filter rules against known cases and brute-force matching. All URLs are synthetic."""

import random
import re
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from footfall.llm import queries
from footfall.llm.url_filter import (
    index_rules,
    apply_url_rules,
    compile_pattern_rules,
    compile_site_rules,
)
from tests.llm.corpus import collect_sorted_rows, make_dirty_input
from tests.support import physical_plan

LONG_PATH = "/es/" + "a/" * 50_000

# Each case is a URL followed by its expected host, path, site rule, verdict and pattern.
URL_CASES = [
    (None, "", "", None, "allow", None),
    ("", "", "", None, "allow", None),
    ("example.com/en/", "", "", None, "allow", None),
    (
        "http://example.com/en/1",
        "example.com",
        "/en/1",
        "example.com/en/",
        "block",
        None,
    ),
    (
        "HTTP://A.Example.COM/en/?q#f",
        "a.example.com",
        "/en/",
        "example.com/en/",
        "block",
        None,
    ),
    (
        "http://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
        None,
    ),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow", None),
    ("http://my-example.com/en/", "my-example.com", "/en/", "com/", "allow", None),
    ("http://example.com?/en/", "example.com", "", None, "allow", None),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow", None),
    ("http://example.com.org/en/", "example.com.org", "/en/", None, "allow", None),
    ("http://a.org/?to=http://b.net/es/", "a.org", "/", None, "allow", None),
    ("a\nb://É\n.net/fr/\n", "É\n.net", "/fr/\n", "net/fr/", "block", None),
    (f"://net{LONG_PATH}", "net", LONG_PATH, "net/es/", "block", None),
    ("http://m.Casino-win.org/", "m.casino-win.org", "/", None, "block", "||casino^"),
    ("http://casino.com/", "casino.com", "/", "com/", "allow", None),
    ("http://roads.org/ads/", "roads.org", "/ads/", None, "allow", None),
]


def page_frame(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")


def make_pattern_rules(spark, rows):
    return compile_pattern_rules(
        spark.createDataFrame(rows, "pattern string, verdict string")
    )


def reference_match(pattern, url):
    start_anchor, body, end_anchor = re.fullmatch(
        r"(\|{0,2})(.*?)(\|?)", pattern
    ).groups()
    regex = "".join(
        {"*": ".*", "^": "([^a-z0-9]|$)"}.get(char, re.escape(char))
        for char in body.lower()
    )
    prefix = {"": "", "|": "^", "||": r"^[a-z]*://([^/?#]*\.)?"}[start_anchor]
    return re.search(prefix + regex + "$" * len(end_anchor), url.lower())


def test_url_verdicts_query_matches_known_cases(spark, tmp_path):
    pages = pd.DataFrame(
        {"page_id": range(len(URL_CASES)), "url": [case[0] for case in URL_CASES]}
    )
    pages.to_parquet(tmp_path / "pages.parquet")
    verdicts_df = queries.url_verdicts(spark, str(tmp_path))
    assert [row[1:] for row in collect_sorted_rows(verdicts_df)] == [
        case[1:] for case in URL_CASES
    ]
    assert not re.search(
        "Python|Pandas|Arrow|NestedLoop|Cartesian", physical_plan(verdicts_df)
    )


def test_indexed_rule_lookup_matches_brute_force(spark):
    rng = random.Random(0)
    words = ["ad", "ads", "Ad", "b", "x1", "road"]

    def join_random_words(count, separators):
        return "".join(rng.choice(words) + rng.choice(separators) for _ in range(count))

    urls = [
        f"http://{join_random_words(2, '.-')}org/{join_random_words(rng.randint(0, 3), ['/', '?', '.', '+', ''])}"
        for _ in range(300)
    ]
    bodies = (join_random_words(rng.randint(2, 3), [*"./-*^+", ""]) for _ in range(200))
    patterns = (
        rng.choice(["", "", "||", "|"]) + body + rng.choice(["", "", "|"])
        for body in bodies
    )
    rules = [(pattern, rng.choice(["allow", "block"])) for pattern in patterns]

    def find_longest_match(url):
        matches = (
            (len(pattern), verdict, pattern)
            for pattern, verdict in rules
            if reference_match(pattern, url)
        )
        return max(matches, default=(0, "unlisted", None))[1:]

    compiled_rules = make_pattern_rules(
        spark, [*rules, *rules[:9], (None, "block"), ("", "block"), ("ad", None)]
    )
    actual = collect_sorted_rows(
        apply_url_rules(page_frame(spark, urls), compiled_rules, "unlisted").select(
            "page_id", "verdict", "pattern"
        )
    )
    assert [row[1:] for row in actual] == [find_longest_match(url) for url in urls]
    assert len({row[2] for row in actual}) > 30


def test_rule_is_indexed_by_rarest_complete_token(spark):
    tokens = spark.createDataFrame(
        [""] * 9 + ["com"] * 8 + ["shop"] * 3 + ["sale"], "string"
    ).toDF("token")
    rules = make_pattern_rules(
        spark,
        [
            (pattern, "block")
            for pattern in ("||shop.com/sale/", "||shop.com/sale", "*sale*")
        ],
    )
    token_by_rule = dict(
        collect_sorted_rows(index_rules(rules, tokens).select("rule", "token"))
    )
    assert token_by_rule == {
        "||shop.com/sale/": "sale",
        "||shop.com/sale": "shop",
        "*sale*": "",
    }


def test_preserves_duplicate_rows_and_extra_columns(spark):
    pages = make_dirty_input(
        page_frame(spark, ["http://a.org", None, "http://b.org/x"] * 3), "page_id"
    )
    sites = [("A.org", None, "block"), (None, "/", "block"), ("b.org", "/", None)]
    rules = compile_site_rules(
        spark.createDataFrame(sites, "host string, path string, verdict string")
    )
    verdicts_df = apply_url_rules(pages.withColumn("verdict", F.lit(1)), rules)
    expected = Counter(
        (*row, "block" if row.url == "http://a.org" else "allow")
        for row in pages.collect()
    )
    assert (
        Counter(collect_sorted_rows(verdicts_df.select(*pages.columns, "verdict")))
        == expected
    )


@pytest.mark.parametrize("urls", [[], ["http://a.org/"]])
def test_empty_rule_set_returns_default_verdict(spark, urls):
    verdicts_df = apply_url_rules(
        page_frame(spark, urls), make_pattern_rules(spark, [])
    )
    assert collect_sorted_rows(verdicts_df.select("verdict")) == [("allow",)] * len(
        urls
    )
