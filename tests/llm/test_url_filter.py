"""Tests that the token index gives the same verdicts as evaluating every rule. All URLs are synthetic."""

import random
import re
from itertools import product

import pyarrow as pa

from parcelcast.llm.jobs import SITE_VERDICTS
from parcelcast.llm.url_filter import UrlFilter
from parcelcast.llm.url_rules import (
    build_pattern_rule,
    build_site_rule,
    build_default_pattern_rules,
)
from parcelcast.runtime import create_small_df
from tests.llm.corpora import with_clashing_columns
from tests.support import physical_plan

EXPECTED = {
    "https://A.Example.ORG/es/x?q#f": (
        "a.example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    "https://example.org/ES/x": ("example.org", "/ES/x", "org/", "allow"),
    "https://example.org/en/19": ("example.org", "/en/19", "example.org/en/1", "block"),
    "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "https://example.org": ("example.org", "", None, "allow"),
    "https://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
    "https://Ä.net?to=http://example.org/es/": ("Ä.net", "", None, "allow"),
    "https://a.net/b.com/de/": ("a.net", "/b.com/de/", None, "allow"),
    "https://casino.com/fr/": ("casino.com", "/fr/", "com/fr/", "allow"),
    "https://a.net/Best-CASINO": ("a.net", "/Best-CASINO", "^casino^", "block"),
    "https://a.net/wiki/casino": ("a.net", "/wiki/casino", "/wiki/", "allow"),
    "https://roads.net/montecasino#casino": (
        "roads.net",
        "/montecasino",
        None,
        "allow",
    ),
    "example.org/es/": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_urls_df(spark, urls):
    return create_small_df(spark, zip(urls), "url string")


def test_url_parsing_and_rule_precedence(spark):
    urls_df = with_clashing_columns(make_urls_df(spark, EXPECTED))
    rules = [
        *(build_site_rule(verdict, site) for site, verdict in SITE_VERDICTS.items()),
        *build_default_pattern_rules(),
    ]
    verdicts_df = UrlFilter.indexed_for(urls_df, rules).judge(urls_df)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict)
        for row in verdicts_df.collect()
    } == EXPECTED
    assert "Exchange" not in physical_plan(verdicts_df)


def test_index_finds_all_matches_for_random_patterns(spark):
    rng = random.Random(1)
    fragments = ["ab", "C", "d1", "ef", ".", "/", "-", "é"]
    addresses = ["".join(rng.choices(fragments, k=9)) for _ in range(400)]
    patterns = (
        "".join(rng.choices([*fragments, "*", "^", "^"], k=rng.randint(3, 6)))
        for _ in range(500)
    )
    rules = [
        build_pattern_rule(
            "block", rng.choice(["", "||"]) + pattern + rng.choice(["", "|"])
        )
        for pattern in patterns
    ]
    index = UrlFilter.indexed_for(
        make_urls_df(spark, [f"http://{address}" for address in addresses]), rules
    )
    all_pairs = product(enumerate(index.rules), enumerate(addresses))
    matches = {
        (rule_id, row)
        for (rule_id, rule), (row, address) in all_pairs
        if re.search(rule.regex, address)
    }
    candidates = {
        (rule_id, row)
        for rule_id, rows in index.candidates(pa.array(addresses))
        for row in rows
    }
    assert (
        any(rule_id not in index.unfiled for rule_id, _ in matches)
        and matches <= candidates
    )
    expected = [
        max((n for n, matched_row in matches if matched_row == row), default=None)
        for row in range(len(addresses))
    ]
    assert index.winners(pa.array(addresses)).to_pylist() == expected


def test_rule_is_indexed_by_rarest_token(spark):
    addresses = [f"www.site{i}.com/news/" for i in range(300)]
    rules = [build_site_rule("block", address) for address in addresses]
    index = UrlFilter.indexed_for(
        make_urls_df(spark, [f"http://{address}" for address in addresses]), rules
    )
    assert [len(rows) for _, rows in index.candidates(pa.array(addresses))] == [1] * 300


def test_uses_default_verdict_without_rules(spark):
    urls_df = make_urls_df(spark, ["http://a.org/" + "x/" * 100_000])
    assert UrlFilter.indexed_for(urls_df, []).judge(urls_df, "block").first()[-2:] == (
        None,
        "block",
    )
