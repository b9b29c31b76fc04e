"""Test that the Bloom filter cascade is exact and that URL verdicts follow the rules."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import concat, lit

from patronage.llm.bloom import build_cascade
from patronage.llm.queries import URL_RULES
from patronage.llm.url_filter import classify_urls
from tests.comparing import values
from tests.llm.corpora import collect_by_id, make_df
from tests.plans import plan_of

# Synthetic URLs mapped to their expected (host, path, rule, verdict).
CASES = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.net/x": ("", "", None, "allow"),
    "http://example.net": ("example.net", "", None, "allow"),
    "http://net/": ("net", "/", "net/", "block"),
    "HTTP://A.Example.NET/en/1?q=/#f": (
        "a.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "http://planet/en/": ("planet", "/en/", None, "allow"),
    "http://example.com/de": ("example.com", "/de", None, "allow"),
    "x?://É.example.com/de/ä b\nc#": (
        "É.example.com",
        "/de/ä b\nc",
        "example.com/de/",
        "block",
    ),
    "http://a.org?to=http://b.net/": ("a.org", "", None, "allow"),
    "http://me@w.bad.org.:80/en/": ("me@w.bad.org.:80", "/en/", None, "block"),
    "http://bad.org/fr/1": ("bad.org", "/fr/1", "org/fr/", "allow"),
    "http://notbad.org/": ("notbad.org", "/", None, "allow"),
    "://" + "a." * 50_000 + "net/": ("a." * 50_000 + "net", "/", "net/", "block"),
}


def make_rules_df(spark, rows=URL_RULES):
    return make_df(spark, rows, verdict=pa.string(), host=pa.string(), path=pa.string())


def pages(spark, urls):
    return make_df(spark, enumerate(urls), page_id=pa.int64(), url=pa.string())


def test_cascade_is_exact_over_universe_despite_high_false_positive_rate(spark):
    def make_keys_df(*range_args):
        return spark.range(*range_args).select(concat(lit("site-"), "id"))

    cascade = build_cascade(
        make_keys_df(0, 2400, 3),
        make_keys_df(2000).union(make_keys_df(50)),
        error_rate=0.2,
    )
    assert len(cascade.levels) > 3
    is_member = cascade.holds(pa.array([f"site-{i}" for i in range(2000)]))
    assert is_member.tolist() == [i % 3 == 0 for i in range(2000)]
    with pytest.raises(ValueError, match="split the list"):
        build_cascade(make_keys_df(5000), make_keys_df(10), max_bytes=100)


def test_classifies_edge_case_urls_without_join_or_shuffle(spark):
    blocklist_df = make_df(
        spark, [("Bad.org",), ("bad.org",), (None,)], name=pa.string()
    )
    pages_df = pages(spark, CASES).withColumns(
        {"host": lit("own"), "verdict": lit("own")}
    )
    classified_df = classify_urls(
        pages_df,
        make_rules_df(spark, [*URL_RULES * 2, ("block", None, "/")]),
        blocklist_df,
    )
    actual = collect_by_id(classified_df, "page_id")
    for page_id, expected in enumerate(CASES.values()):
        assert (
            tuple(map(actual[page_id].get, ("host", "path", "rule", "verdict")))
            == expected
        )
    assert "Join" not in plan_of(classified_df) and "Exchange" not in plan_of(
        classified_df
    )


def test_verdicts_are_unchanged_when_blocklist_exceeds_one_cascade(spark):
    blocklist_df = make_df(spark, [("bad.org",), (None,)], name=pa.string())
    classified_df = classify_urls(
        pages(spark, CASES), make_rules_df(spark), blocklist_df, cascade_keys=2
    )
    assert values(classified_df, "page_id", "host", "path", "rule", "verdict") == [
        (page_id, *expected) for page_id, expected in enumerate(CASES.values())
    ]
    assert classified_df.columns == [
        "page_id",
        "url",
        "host",
        "path",
        "rule",
        "verdict",
        "blocked_domain",
    ]


def test_rule_ties_prefer_longer_host_then_block(spark):
    tied_rules = [
        ("block", "b", "/xy"),
        ("allow", "a.b", "/"),
        ("allow", "c", ""),
        ("block", "c", ""),
    ]
    classified_df = classify_urls(
        pages(spark, ["s://a.b/xy", "s://c", "s://c"]), make_rules_df(spark, tied_rules)
    )
    assert values(classified_df, "rule", "verdict") == [
        ("a.b/", "allow"),
        ("c", "block"),
        ("c", "block"),
    ]


def test_handles_empty_tables_and_rejects_invalid_rules(spark):
    assert classify_urls(pages(spark, []), make_rules_df(spark)).count() == 0
    assert values(
        classify_urls(pages(spark, ["s://net/"]), make_rules_df(spark, [])), "verdict"
    ) == ["allow"]
    with pytest.raises(ValueError, match="not a valid rule"):
        classify_urls(pages(spark, []), make_rules_df(spark, [("deny", "net", "/")]))
