"""URL filter tests against hand-computed results and exhaustive rule mining. URLs are synthetic."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from reelgauge.llm.queries import URL_LIST
from reelgauge.llm.urls import filter_urls, label_by_list, mine_rules
from reelgauge.sources.tables import create_local_df
from tests.llm.support import collect_by_id, words
from tests.support import collect_sorted_rows


def pages(spark, urls: list):
    return create_local_df(spark, list(enumerate(urls)), "page_id bigint, url string")


def make_labelled_urls_df(spark, rows: list):
    return create_local_df(spark, rows, "url string, verdict string")


def test_longest_matching_list_rule_takes_precedence(spark):
    expected = {
        "https://A.Example.COM/en/x?q#f": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "x://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://net/es/?to=http://a.com/": ("net", "/es/", "net/es/", "block"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://É.net:80/fr/\n": ("É.net:80", "/fr/\n", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules_df = mine_rules(make_labelled_urls_df(spark, []))
    rows_by_id = collect_by_id(
        filter_urls(pages(spark, list(expected)), URL_LIST, rules_df)
    )
    assert [
        tuple(rows_by_id[page_id])[1:5] for page_id in range(len(expected))
    ] == list(expected.values())


def test_rule_mining_and_matching_agree_with_exhaustive_search(spark, like_a_cluster):
    rng, examples = Random(1), {}
    for page_id in range(400):
        site, tld, section = (
            rng.choice("abc"),
            rng.choice(["com", "org"]),
            rng.choice("xyz"),
        )
        tokens = (
            f"site={site}",
            "domain=d",
            f"tld={tld}",
            f"section={section}",
            "page=0",
        )
        tokens += tuple(f"word={word}" for word in (site, "d", tld, section))
        should_block = (site, section) == ("a", "x") or (site, tld) == ("b", "org")
        verdict = "block" if should_block != (rng.random() < 0.05) else "allow"
        examples[f"http://{site}.d.{tld}/{section}/{page_id}"] = sorted(tokens), verdict
    itemset_counts = Counter(
        (itemset, outcome)
        for tokens, verdict in examples.values()
        for size in range(1, len(tokens) + 1)
        for itemset in combinations(tokens, size)
        for outcome in (verdict, "any")
    )
    candidate_rules = {
        (itemset, verdict): (count / itemset_counts[itemset, "any"], count / 400)
        for (itemset, verdict), count in itemset_counts.items()
        if verdict != "any"
        and count >= 20
        and count / itemset_counts[itemset, "any"] >= 0.9
    }
    expected = {
        (itemset, verdict): metrics
        for (itemset, verdict), metrics in candidate_rules.items()
        for subsets in [combinations(itemset, len(itemset) - 1)]
        if all(
            candidate_rules.get((subset, verdict), (0,))[0] < metrics[0]
            for subset in subsets
        )
    }

    rows = [(url, verdict) for url, (_, verdict) in examples.items()]
    rules_df = mine_rules(
        make_labelled_urls_df(spark, rows * 2 + [("http://a.d.com/", None)]), 0.05, 0.9
    )
    mined_rules = {
        (tuple(rule.tokens), rule.verdict): rule[-2:] for rule in rules_df.collect()
    }
    assert mined_rules == expected and (("section=x", "site=a"), "block") in mined_rules

    rows_by_id = collect_by_id(
        filter_urls(pages(spark, list(examples)), {}, rules_df, default="undecided")
    )
    for page_id, (tokens, _) in enumerate(examples.values()):
        matching_rules = [
            (*metrics, -len(itemset), verdict)
            for (itemset, verdict), metrics in expected.items()
            if set(itemset) <= set(tokens)
        ]
        confidence, *_, verdict = max(matching_rules, default=(None, "undecided"))
        assert (rows_by_id[page_id]["confidence"], rows_by_id[page_id]["verdict"]) == (
            confidence,
            verdict,
        )


def test_word_rules_are_mined_and_matched_at_any_url_position(spark):
    path_templates = [
        "/a/x{}/casino/p",
        "/b/best-casino-bonus-{}",
        "/c?id={}&topic=casino",
    ]
    path_prefix = "/".join(words(1, 60))
    rows = [
        (
            f"http://d.org/{path_prefix}{template.format(i)}".replace("casino", word),
            verdict,
        )
        for word, verdict in (("casino", "block"), ("garden", "allow"))
        for template in path_templates
        for i in range(2)
    ]
    unseen_urls = [
        "http://my-Casino.net/",
        f"http://e.net/{path_prefix}/casino_9/q",
        "http://e.net/casinos",
    ]
    result_df = filter_urls(
        pages(spark, unseen_urls), {}, mine_rules(make_labelled_urls_df(spark, rows))
    )
    expected = [
        (0, "block", "word=casino"),
        (1, "block", "word=casino"),
        (2, "allow", None),
    ]
    assert (
        collect_sorted_rows(result_df.select("page_id", "verdict", "mined_rule"))
        == expected
    )


def test_handles_long_similar_urls_duplicate_rows_and_column_name_collisions(spark):
    long_url = "http://" + "sub." * 3000 + "spam.net/fr/" + "deep/" * 3000
    rows = [(7, f"{long_url}{i}", "x", "x", "x") for i in range(6)]
    rows += [(None, long_url.replace("/fr/", "/de/"), "x", "x", "x")] * 2
    pages_df = create_local_df(
        spark, rows, "page_id long, url string, host string, rule string, key string"
    )
    result_df = filter_urls(
        pages_df, URL_LIST, mine_rules(label_by_list(pages_df, URL_LIST))
    )
    expected = [(None, None, "block")] * 2 + [(7, "net/fr/", "block")] * 6
    assert (
        collect_sorted_rows(result_df.select("page_id", "rule", "verdict")) == expected
    )


def test_rejects_min_support_too_low_to_bound_rule_count(spark):
    with pytest.raises(ValueError, match="min_support"):
        mine_rules(make_labelled_urls_df(spark, []), min_support=1e-6)
