"""Tests for longest-match URL rules and for rule mining against a brute-force reference.

All URLs in this module are synthetic.
"""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from stratafold.llm.queries import URL_RULES
from stratafold.llm.urls import RuleMiningConfig, classify_urls, mine_rules
from tests.llm.support import random_text, with_conflicting_columns
from tests.support import make_df, sort_rows, rows_of


def pages(spark, rows):
    return with_conflicting_columns(make_df(spark, "page_id bigint, url string", rows))


def test_longest_matching_explicit_rule_takes_precedence(spark):
    cases = {
        "http://A.Example.ORG/es/X?q=/": (
            "a.example.org",
            "/es/X",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12#x": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "x://com/de/a\nb://c": ("com", "/de/a\nb://c", "com/de/", "block"),
        "http://É.org?x=/es/": ("É.org", "", None, "allow"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        **dict.fromkeys([None, "", "example.org/es/"], ("", "", None, "allow")),
    }
    rows = [*enumerate(cases), (8, ""), (None, "")]
    classified_df = classify_urls(
        pages(spark, rows), URL_RULES, mining=RuleMiningConfig(min_urls=9)
    )
    assert rows_of(classified_df) == sort_rows(
        (page_id, *cases[url], None) for page_id, url in rows
    )
    assert classify_urls(pages(spark, []), URL_RULES).count() == 0


def test_mined_rules_match_brute_force(spark):
    rng, examples, counts = Random(0), [], Counter()
    for index in range(300):
        host, path = rng.sample("abcd", 2), rng.sample("wxyz", 2)
        is_blocked = ("a" in host and "x" in path) != (rng.random() < 0.05)
        verdict = "block" if is_blocked else "allow"
        examples.append((".".join(host), f"/{'/'.join(path)}/{index}", verdict))
        tokens = sorted(
            [*(f"host:{token}" for token in host), *(f"path:{token}" for token in path)]
        )
        counts.update(
            (subset, verdict) for n in range(1, 5) for subset in combinations(tokens, n)
        )

    def compute_confidence(tokens, verdict):
        return counts[tokens, verdict] / (
            counts[tokens, "allow"] + counts[tokens, "block"] or 1
        )

    expected = {
        (tokens, verdict): pytest.approx([confidence, count / 300])
        for (tokens, verdict), count in counts.items()
        if count >= 12 and (confidence := compute_confidence(tokens, verdict)) >= 0.9
        if all(
            compute_confidence(subset, verdict) < confidence
            for subset in combinations(tokens, len(tokens) - 1)
        )
    }
    labels_df = make_df(
        spark, "host string, path string, verdict string", examples + examples[:50]
    )
    rules = rows_of(
        mine_rules(labels_df, RuleMiningConfig(min_support=0.04)).drop("anchor")
    )
    assert {
        (tuple(tokens), verdict): metrics for tokens, verdict, *metrics in rules
    } == expected
    assert (("host:a", "path:x"), "block") in expected


def test_mined_rules_match_brute_force_for_long_urls(spark):
    rng, examples, counts = Random(1), [], Counter()
    for index in range(120):
        # Neither "x" nor "y" predicts the label alone (XOR), and "s" and "t" always co-occur.
        path = [
            *rng.sample("abcdefghi", 7),
            *"st",
            *(c for c in "xy" if rng.random() < 0.5),
        ]
        is_blocked = (("x" in path) != ("y" in path)) != (rng.random() < 0.04)
        verdict = "block" if is_blocked else "allow"
        examples.append(("h", f"/{'/'.join(path)}/{index}", verdict))
        tokens = sorted(["host:h", *(f"path:{token}" for token in path)])
        counts.update(
            (subset, verdict)
            for n in range(1, 13)
            for subset in combinations(tokens, n)
        )

    def compute_confidence(tokens, verdict):
        return counts[tokens, verdict] / (
            counts[tokens, "allow"] + counts[tokens, "block"] or 1
        )

    expected = {
        (tokens, verdict): pytest.approx([confidence, count / 120])
        for (tokens, verdict), count in counts.items()
        if count >= 5 and (confidence := compute_confidence(tokens, verdict)) >= 0.9
        if all(
            compute_confidence(subset, verdict) < confidence
            for subset in combinations(tokens, len(tokens) - 1)
        )
    }
    labels_df = make_df(spark, "host string, path string, verdict string", examples)
    rules = rows_of(mine_rules(labels_df).drop("anchor"))
    assert {
        (tuple(tokens), verdict): metrics for tokens, verdict, *metrics in rules
    } == expected
    assert (("path:x", "path:y"), "allow") in expected


def test_token_shared_with_long_allowed_urls_does_not_block(spark):
    examples = {"win.test/": "block", "docs.test/a/b/c/d/e/f/g/h/i/": "allow"}
    labels = [
        (f"http://{url}{n}.html", verdict)
        for url, verdict in examples.items()
        for n in range(9)
    ]
    labels_df = make_df(spark, "url string, verdict string", labels)
    urls = ["http://clean.test/index.html", "http://win.test/"]
    classified_df = classify_urls(pages(spark, list(enumerate(urls))), [], labels_df)
    assert rows_of(classified_df.select("page_id", "verdict", "mined_rule")) == [
        (0, "allow", None),
        (1, "block", "host:win"),
    ]


def test_mines_all_rules_when_long_template_tokens_also_occur_separately(spark):
    template = [f"t{n:02}" for n in range(60)]
    examples = [("h", f"/{'/'.join(template)}/{n}", "block") for n in range(5)]
    examples += [("h", f"/{token}", "allow") for token in template]
    rules_df = mine_rules(
        make_df(spark, "host string, path string, verdict string", examples)
    )
    expected = [
        ([f"path:{a}", f"path:{b}"], "block", 1.0) for a, b in combinations(template, 2)
    ]
    expected.append((["host:h"], "allow", 60 / 65))
    assert rows_of(rules_df.select("tokens", "verdict", "confidence")) == sort_rows(
        expected
    )


def test_mined_rules_classify_unlisted_urls_without_combinatorial_explosion(spark):
    template = random_text(0, 60).replace(" ", "/")
    examples = {
        "win.test/bonus": "block",
        "win.test/news": "allow",
        "shop.test/bonus": "allow",
    }
    examples[f"docs.test/{template}"] = "allow"
    labels = [
        (f"http://{url}/{n}", verdict)
        for url, verdict in examples.items()
        for n in range(9)
    ]
    long_path = random_text(1, 20_000).replace(" ", "/")
    urls = [
        f"http://m.win.test/{long_path}/BONUS",
        "http://shop.test/",
        "http://win.test/other",
    ]
    labels_df = make_df(
        spark, "url string, verdict string", [*labels, (None, "block"), (urls[2], None)]
    )
    classified_df = classify_urls(pages(spark, list(enumerate(urls))), [], labels_df)
    assert rows_of(classified_df.select("page_id", "verdict", "mined_rule")) == [
        (0, "block", "host:win path:bonus"),
        (1, "allow", "host:shop"),
        (2, "allow", None),
    ]
