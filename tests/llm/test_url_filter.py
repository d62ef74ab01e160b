from itertools import chain

import numpy as np
import pytest

from reelyard.llm.corpus import URL_RULES
from reelyard.llm.url_filter import (
    ALLOW,
    BLOCK,
    PropagationConfig,
    UrlRule,
    classify_urls,
)
from tests.llm.corpora import table
from tests.support.tables import to_multiset

# All URLs are synthetic.
CASES = [
    ("https://shop.COM/a?x=/b#c", "shop.com", "/a", "com/", ALLOW),
    ("http://example.com/en/1", "example.com", "/en/1", "example.com/en/", BLOCK),
    ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", BLOCK),
    (
        "http://a.www.example.com/en/1",
        "a.www.example.com",
        "/en/1",
        "www.example.com/en/",
        ALLOW,
    ),
    ("http://myexample.com/en/1", "myexample.com", "/en/1", "com/", ALLOW),
    ("http://example.com/EN/1", "example.com", "/EN/1", "com/", ALLOW),
    ("http://bare.com?next=http://b.net/es/", "bare.com", "", None, ALLOW),
    ("http://port.com:80/", "port.com:80", "/", None, ALLOW),
    ("x://É.net/es/\nmore", "É.net", "/es/\nmore", "net/es/", BLOCK),
    ("http://partly.net/fr/1", "partly.net", "/fr/1", "net/fr/", BLOCK),
    ("http://partly.net/fr", "partly.net", "/fr", None, ALLOW),
    ("http://mostly.net/fr/1", "mostly.net", "/fr/1", "net/fr/", BLOCK),
    ("http://mostly.net/es/1", "mostly.net", "/es/1", "net/es/", BLOCK),
    ("http://mostly.net/de/1", "mostly.net", "/de/1", None, BLOCK),
    ("file:///es/1", "", "/es/1", None, ALLOW),
    ("example.com/en/1", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]
LINK_GRAPH = {
    "good": ["friend", "forum"],
    "friend": ["far", "good"],
    "far": [],
    "forum": ["bad"],
    "farm": ["bad"],
    "feeder": ["farm"],
    "bad": ["victim"],
    "victim": [],
    "shady": ["uncrawled.bad"],
}


def test_longest_matching_rule_takes_precedence(spark):
    htmls = [None, "", "<a " * 50_000, "<a href='/relative'>"]
    rows = [(n, case[0], htmls[n % 4]) for n, case in enumerate(CASES)]
    expected = [(n, *case[1:]) for n, case in enumerate(CASES)]
    classified_df = classify_urls(
        table(spark, "pages", [*rows, rows[0], (None, *rows[1][1:])]), URL_RULES
    )
    assert to_multiset(classified_df.drop("trust", "distrust")) == to_multiset(
        [*expected, expected[0], (None, *expected[1][1:])]
    )


def test_block_rule_takes_precedence_on_tie(spark):
    pages_df = table(spark, "pages", [(1, "http://a.b/")])
    assert (
        classify_urls(pages_df, [UrlRule(ALLOW, "b"), UrlRule(BLOCK, "b")])
        .first()
        .verdict
        == BLOCK
    )


def test_trust_propagates_forward_and_distrust_backward(spark, as_on_a_cluster):
    anchors = """<A class=x HREF="https://{0}/1"> <a href=//{0}/2> <a data-href="http://bad/"> <a href='http://{1}'>"""
    rows = [
        (
            n,
            f"http://{host}/",
            "".join(anchors.format(target.upper(), host) for target in targets),
        )
        for n, (host, targets) in enumerate(LINK_GRAPH.items())
    ]
    config = PropagationConfig(damping=0.5, tolerance=0.001)
    classified = classify_urls(
        table(spark, "pages", rows),
        [UrlRule(ALLOW, "good"), UrlRule(BLOCK, "bad")],
        config,
    ).collect()
    assert {row.host for row in classified if row.verdict == BLOCK} == {
        "bad",
        "farm",
        "feeder",
        "shady",
    }

    hosts = sorted({*LINK_GRAPH, *chain(*LINK_GRAPH.values())})
    adjacency = np.array(
        [[target in LINK_GRAPH.get(host, ()) for target in hosts] for host in hosts]
    )
    for column, edges, seed in (
        ("trust", adjacency, "good"),
        ("distrust", adjacency.T, "bad"),
    ):
        transition = 0.5 * edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(len(hosts)) - transition.T,
            [float(host.endswith(seed)) for host in hosts],
        )
        assert all(
            row[column] == pytest.approx(expected[hosts.index(row.host)], abs=0.002)
            for row in classified
        )


def test_small_distrust_scores_accumulate_across_link_farm(spark):
    farm_urls = [f"http://farm{n}/" for n in range(200)]
    rows = [(n, url, "<a href=http://bad/>") for n, url in enumerate(farm_urls)]
    rows.append(
        (200, "http://feeder/", "".join(f"<a href={url}>" for url in farm_urls))
    )
    feeder = (
        classify_urls(table(spark, "pages", rows), [UrlRule(BLOCK, "bad")])
        .where("host = 'feeder'")
        .first()
    )
    assert (feeder.verdict, feeder.distrust) == (BLOCK, pytest.approx(0.85**2))
