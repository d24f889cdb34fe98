"""Tests for URL filtering. All URLs defined here are synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from farehouse.llm import jobs
from farehouse.llm.urls import Rule, TreeSettings, with_url_verdicts

# Maps each URL to its expected (host, path, rule, verdict).
URL_RULE_CASES = {
    "https://A.Example.ORG/en/15?x=/es/": (
        "a.example.org",
        "/en/15",
        "example.org/en/1",
        "block",
    ),
    "http://example.org/es/#top": ("example.org", "/es/", "example.org/es/", "block"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://notexample.org/es/1": ("notexample.org", "/es/1", "org/", "allow"),
    "http://b.example.org?next=/es/": ("b.example.org", "", None, "allow"),
    "http://c.example.com/de": ("c.example.com", "/de", None, "allow"),
    "x://com/de/a://org/": ("com", "/de/a://org/", "com/de/", "block"),
    "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
    "http://É.example.com/fr/\nx": ("É.example.com", "/fr/\nx", "com/fr/", "allow"),
    "http://deep.example.net"
    + "/a" * 5000: ("deep.example.net", "/a" * 5000, None, "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_applies_longest_matching_rule_and_keeps_edge_case_rows(spark):
    rows = [(url, "mine", "mine") for url in [*URL_RULE_CASES, *URL_RULE_CASES]]
    pages_df = spark.createDataFrame(rows, "url string, host string, key string")
    result = with_url_verdicts(
        pages_df, jobs.URL_RULES, settings=TreeSettings(depth=2)
    ).collect()
    assert Counter(row.url for row in result) == dict.fromkeys(URL_RULE_CASES, 2)
    assert all(
        (row.host, row.path, row.rule, row.verdict, row.key)
        == (*URL_RULE_CASES[row.url], "mine")
        for row in result
    )
    assert {row.template for row in result if row.host.startswith("deep")} == {
        "/a/a/**"
    }


@pytest.fixture(scope="module")
def learned(spark):
    names = [f"{first}{second}" for first in "ghij" for second in "klmno"]
    rows = [(f"shop/tag/{name}", True) for name in names] + [
        (f"shop/item/{n}.html", False) for n in range(20)
    ]
    rows += [
        ("shop/tag/unseen", None),
        ("shop/item/99", None),
        ("shop/help", None),
        ("blog/tag/unseen", None),
    ]
    rows += [
        (f"wiki/{section}/{kind}/{n}", kind == "edit")
        for section in "xy"
        for kind in ("edit", "read")
        for n in (1, 2)
    ]
    rows += [
        (f"forum/{name}/{kind}", kind == "login")
        for name in names
        for kind in ("login", "posts")
    ]
    rows += [("forum/newcomer/login", None), ("small/once", True)] + [
        (f"mixed/{n}", n % 3 > 0) for n in range(30)
    ]
    pages_df = spark.createDataFrame(
        [(f"https://{url}", is_bad) for url, is_bad in rows], "url string, bad boolean"
    )
    return {
        row.url.removeprefix("https://"): row
        for row in with_url_verdicts(pages_df, is_bad=col("bad")).collect()
    }


@pytest.mark.parametrize(
    ("url", "template", "purity", "verdict"),
    [
        pytest.param(
            "shop/tag/unseen",
            "/tag/*",
            21 / 22,
            "block",
            id="a rare segment joins its siblings",
        ),
        pytest.param(
            "shop/item/99", "/item/*", 1 / 22, "allow", id="an id is a wildcard"
        ),
        pytest.param(
            "shop/help", "/help", 1 / 2, "allow", id="no labels leave the prior"
        ),
        pytest.param(
            "blog/tag/unseen",
            "/tag/unseen",
            1 / 2,
            "allow",
            id="hosts do not share trees",
        ),
        pytest.param(
            "wiki/x/edit/1",
            "/*/edit/*",
            5 / 6,
            "block",
            id="merged branches pool their evidence",
        ),
        pytest.param(
            "wiki/y/read/1",
            "/*/read/*",
            1 / 6,
            "allow",
            id="unlike branches stay apart",
        ),
        pytest.param(
            "forum/newcomer/login",
            "/*/login",
            21 / 22,
            "block",
            id="a wildcard in the middle",
        ),
        pytest.param("small/once", "/once", 2 / 3, "allow", id="one label is too few"),
        pytest.param("mixed/1", "/*", 21 / 32, "allow", id="an impure template stays"),
    ],
)
def test_learns_templates_with_smoothed_purity(learned, url, template, purity, verdict):
    assert (learned[url].template, learned[url].purity, learned[url].verdict) == (
        template,
        purity,
        verdict,
    )


def test_paths_differing_only_in_deep_segments_get_separate_verdicts(spark):
    rows = [
        (f"https://host{depth}{'/a' * depth}/{kind}/{index}", is_bad)
        for depth in (8, 3000)
        for kind, is_bad in (("edit", True), ("read", False), ("help", None))
        for index in range(10)
    ]
    result = with_url_verdicts(
        spark.createDataFrame(rows, "url string, bad boolean"), is_bad=col("bad")
    ).collect()
    expected = [
        (True, "block", 11 / 12),
        (False, "allow", 1 / 12),
        (None, "allow", 1 / 2),
    ]
    assert Counter(
        (row.bad, row.verdict, row.purity) for row in result
    ) == dict.fromkeys(expected, 20)


def test_handles_empty_input_and_rejects_unknown_verdict(spark):
    pages_df = spark.createDataFrame([], "url string")
    assert with_url_verdicts(pages_df).collect() == []
    with pytest.raises(ValueError, match="verdict"):
        with_url_verdicts(pages_df, [Rule("maybe", "org")])


def test_job_classifies_every_page_and_tree_blocks_urls_unmatched_by_rules(
    spark, data_root
):
    result = jobs.url_verdicts(spark, data_root / "sf0.01").collect()
    pages_df = jobs.read_table(spark, data_root / "sf0.01", "pages")
    assert len({row.page_id for row in result}) == len(result) == pages_df.count()
    assert {row.verdict for row in result if row.rule is None} == {"allow", "block"}
