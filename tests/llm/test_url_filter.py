"""Tests for manual and mined URL rules against a pure-Python reference. All URLs are synthetic."""

import random
import re
from itertools import combinations

from pyspark.sql import functions as F

from tabfit.llm.queries import URL_RULES, url_verdicts
from tabfit.llm.url_filter import MinedRules, MiningSettings, classify_urls
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES
from tests.support import (
    assert_rows,
    data_dir,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)

PAGE_SCHEMA = "page_id bigint, url string"


def parse_host_and_path(url):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    return re.sub("[A-Z]", lambda match: match[0].lower(), host), slash + path


def match_manual_rule(url):
    host, path = parse_host_and_path(url)
    matching_rules = [
        rule
        for rule in URL_RULES
        if (host == rule.host or host.endswith(f".{rule.host}"))
        and path.startswith(rule.path)
    ]
    return max(matching_rules, key=lambda rule: len(rule.name), default=None)


def tokenize_url(url):
    query = (url or "").partition("#")[0].partition("?")[2]
    parts = zip(
        ("host", "path", "query"), (*parse_host_and_path(url), query), strict=True
    )
    return {
        f"{part}:{word}"
        for part, text in parts
        for word in re.findall(r"[^\W_]+", text.lower())
    }


def mine_reference_rules(labelled_urls, settings):
    transactions = [
        (tokenize_url(url), blocked)
        for url, blocked in labelled_urls
        if blocked is not None
    ]
    blocked_transactions = [tokens for tokens, blocked in transactions if blocked]
    valid_rules = {}
    for rule in {
        frozenset(c)
        for tokens in blocked_transactions
        for n in (1, 2, 3)
        for c in combinations(tokens, n)
    }:
        support_count = sum(rule <= tokens for tokens in blocked_transactions)
        if support_count >= max(
            settings.min_count, settings.min_support * len(blocked_transactions)
        ):
            confidence = support_count / sum(
                rule <= tokens for tokens, _ in transactions
            )
            if confidence >= settings.min_confidence:
                valid_rules[rule] = (
                    support_count / len(blocked_transactions),
                    confidence,
                )
    return {
        rule: metrics
        for rule, metrics in valid_rules.items()
        if not any(other < rule for other in valid_rules)
    }


def assert_filter_decisions(verdicts_df, pages):
    manual_rules = [match_manual_rule(url) for _, url in pages]
    labelled_urls = [
        (url, rule and rule.verdict == "block")
        for (_, url), rule in zip(pages, manual_rules)
    ]
    mined_rules = mine_reference_rules(labelled_urls, MiningSettings())
    expected = []
    for (page_id, url), rule in zip(pages, manual_rules, strict=True):
        fallback = (
            "block"
            if any(itemset <= tokenize_url(url) for itemset in mined_rules)
            else "allow"
        )
        decision = (rule.name, rule.verdict) if rule else (None, fallback)
        expected.append((page_id, *parse_host_and_path(url), *decision))
    assert_rows(verdicts_df.drop("mined_rule"), expected)


def test_mined_rules_match_brute_force_search(table, as_if_large):
    rng, labelled_urls = random.Random(4), []
    for _ in range(800):
        first, second, page = rng.choices(
            ["free", "bets", "news", "pills", "shop", "wiki"], k=3
        )
        is_blocked = {first, second} == {"free", "bets"} or page == "pills"
        labelled_urls.append(
            (
                f"https://{first}-{second}.test/{page}",
                is_blocked != (rng.random() < 0.02),
            )
        )
    mined_rules = MinedRules.fit(
        table("url string, blocked boolean", [*labelled_urls, ("http://x/y", None)])
    )
    expected = mine_reference_rules(labelled_urls, MiningSettings())
    assert {
        frozenset({"host:free", "host:bets"}),
        frozenset({"path:pills"}),
    } <= expected.keys()
    assert_rows(
        mined_rules.rules.drop("tokens"),
        [(" ".join(sorted(r)), *v) for r, v in expected.items()],
    )

    unseen_df = table(
        PAGE_SCHEMA, [(1, "http://bets.new.free.org/"), (2, "http://free.org/bets")]
    )
    verdicts_df = classify_urls(unseen_df, [], mined_rules).select(
        "page_id", "verdict", "mined_rule"
    )
    assert_rows(verdicts_df, [(1, "block", "host:bets host:free"), (2, "allow", None)])


def test_repeated_long_url_avoids_combinatorial_explosion(table):
    long_url = "http://spam.test/" + "/".join(f"w{i}" for i in range(3000))
    rows = [(long_url, True)] * 50 + [("http://fine.test/", False)] * 100
    mined_rules = MinedRules.fit(table("url string, blocked boolean", rows))
    assert "host:spam" in {row.rule for row in mined_rules.rules.collect()}


def test_mines_rules_from_tokens_after_long_common_prefix(table):
    rng, labelled_urls = random.Random(8), []
    prefix = "/".join(f"a{i}" for i in range(14))
    for _ in range(400):
        suffix_tokens = {word for word in "uvwxyz" if rng.random() < 0.4}
        is_blocked = (
            "u" in suffix_tokens
            or {"v", "w"} <= suffix_tokens
            or {"x", "y", "z"} <= suffix_tokens
        )
        labelled_urls.append(
            (f"http://site.test/{prefix}/{'/'.join(sorted(suffix_tokens))}", is_blocked)
        )
    # This itemset reaches minimum support only when short and long URLs are counted together.
    labelled_urls += [
        (f"http://site.test/{path}/p/q", True) for path in ("", "", prefix)
    ]
    labelled_urls += [(f"http://site.test/{prefix}/{word}", False) for word in "pq"]
    mined_rules = MinedRules.fit(table("url string, blocked boolean", labelled_urls))
    expected = {
        " ".join(sorted(r)): v
        for r, v in mine_reference_rules(labelled_urls, MiningSettings()).items()
    }
    assert {
        "path:u",
        "path:v path:w",
        "path:x path:y path:z",
        "path:p path:q",
    } <= expected.keys()
    assert_rows(
        mined_rules.rules.drop("tokens"),
        [(rule, *metrics) for rule, metrics in expected.items()],
    )

    unseen_df = table(
        PAGE_SCHEMA, [(1, "http://new.org/z/y/x"), (2, "http://new.org/z/y")]
    )
    verdicts_df = classify_urls(unseen_df, [], mined_rules).select("page_id", "verdict")
    assert_rows(verdicts_df, [(1, "block"), (2, "allow")])


def test_every_frequent_token_is_a_rule_candidate(table):
    long_url = "http://spam.test/" + "/".join(f"w{i}" for i in range(6000))
    rows = [(long_url, True)] * 3 + [("http://fine.test/", False)] * 3
    mined_rules = MinedRules.fit(table("url string, blocked boolean", rows))
    assert {row.rule for row in mined_rules.rules.collect()} == tokenize_url(
        long_url
    ) - {"host:test"}


def test_classifies_edge_case_urls(table):
    urls = [
        *(
            None,
            "",
            "example.com/en/x",
            "://",
            "http://com",
            "http://com/",
            "http://COM?x=/en/",
        ),
        *(
            "HTTP://Example.COM/en/A",
            "http://example.com/EN/",
            "http://notexample.com/en/",
        ),
        *(
            "http://a.www.example.com/en/",
            "http://awww.example.com/en/",
            "http://com:80/",
        ),
        *(
            "x://É.net/es/#a?b",
            "a?b://net/fr/://c",
            "http://net/es",
            "http://x.net/es/\nline",
        ),
        *("http://net.org/es/", "http://example.com/en/" + "a" * 200_000),
    ]
    pages = [*enumerate(urls), (7, urls[7]), (None, urls[13])]
    pages_df = table(PAGE_SCHEMA, pages).withColumns(
        dict.fromkeys([*CONFLICTING_COLUMN_NAMES, "rule"], F.lit("mine"))
    )
    assert_filter_decisions(classify_urls(pages_df, URL_RULES), pages)


def test_empty_input_produces_no_verdicts(table):
    assert not classify_urls(table(PAGE_SCHEMA, []), URL_RULES).collect()


def test_url_verdicts_query_matches_reference(spark):
    input_dir = data_dir("sf0.01")
    verdicts_df = url_verdicts(spark, input_dir)
    assert_filter_decisions(
        verdicts_df,
        collect_sorted_rows(run_sql("SELECT page_id, url FROM pages", input_dir)),
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(verdicts_df)
    )
