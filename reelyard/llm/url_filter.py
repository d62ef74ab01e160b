"""URL filtering by explicit rules, falling back to link-graph host scores for URLs that match no rule.

Hosts that the rules mostly allow or block are the seeds. Trust propagates forward along links from the allowed seeds,
as in personalised PageRank. Distrust propagates backward from the blocked seeds, because a host controls its outbound
links but not its inbound ones.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    lit,
    max_by,
    octet_length,
    posexplode,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from reelyard.llm.urls import extract_host, extract_path
from reelyard.operators.joins import broadcast_if_small, lookup
from reelyard.operators.lineage import materialize_with_metrics, stored

ALLOW, BLOCK = "allow", "block"
ABSOLUTE_LINK_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^"'\s<>]+)"""
)


@dataclass(frozen=True)
class UrlRule:
    """A rule that allows or blocks URLs on `host` and its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for trust and distrust propagation.

    Each seed starts with a score of 1, and every host splits a `damping` fraction of its incoming score equally among
    its neighbours. Iteration stops once the total change in each score falls below `tolerance`, so no score is
    underestimated by more than ``tolerance * damping / (1 - damping)``. A host is blocked if its distrust exceeds its
    trust by at least `threshold`.
    """

    damping: float = 0.85
    tolerance: float = 0.005
    threshold: float = 0.1


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    config: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Classify each page (`page_id`, `url`, `html`) by the longest matching rule, falling back to its host's scores.

    Returns `page_id`, `host`, `path`, the matched `rule` or null, the `verdict`, and the host's `trust` and `distrust`.

    Ties on rule length go to the longer host, then to the blocking rule. A URL that is null or has no ``://`` gets an
    empty host and path. Such URLs, like hosts unreachable from any seed, are allowed by default. Null HTML has no
    links. Every row is classified, including duplicates, but links are deduplicated to one edge per host pair and
    direction. Other columns are ignored, and empty input produces empty output.
    """
    scores, metrics = materialize_with_metrics(
        compute_host_scores(pages, rules, config),
        row_count=F.count("*"),
        text_bytes=coalesce(F.sum(octet_length("host")), lit(0)),
    )
    score_verdict = when(
        col("distrust") - col("trust") >= config.threshold, BLOCK
    ).otherwise(ALLOW)
    return (
        _apply_url_rules(pages.select("page_id", "url"), rules)
        .join(broadcast_if_small(scores, **metrics), "host", "left")
        .fillna(0.0, ["trust", "distrust"])
        .withColumn("verdict", coalesce("ruling.verdict", score_verdict))
        .select(
            "page_id", "host", "path", "ruling.rule", "verdict", "trust", "distrust"
        )
    )


def compute_host_scores(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    config: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Compute `trust` and `distrust` for each `host` reachable from a seed."""
    verdict_counts = stored(_get_host_verdicts(pages, rules))
    edges = verdict_counts.where("src != host AND src != ''").selectExpr(
        f"stack(2, '{ALLOW}', src, host, '{BLOCK}', host, src) AS (verdict, host, dst)"
    )
    scores = personalised_pagerank(edges, _select_seed_hosts(verdict_counts), config)
    return scores.groupBy("host").agg(
        expr(f"sum(if(verdict = '{ALLOW}', score, 0)) AS trust"),
        expr(f"sum(if(verdict = '{BLOCK}', score, 0)) AS distrust"),
    )


def personalised_pagerank(
    edges: DataFrame, seeds: DataFrame, config: PropagationConfig
) -> DataFrame:
    """Compute a `score` per `verdict` and `host` by propagating from the seeds along edges to `dst`.

    Only the previous iteration's score delta (`wave`) is propagated, so work is limited to hosts reachable from a seed.
    """
    node_key = ["verdict", "host"]
    weights = edges.groupBy(*node_key).agg(
        (config.damping / F.count("*")).alias("share")
    )
    weighted_edges = stored(lookup(edges, weights, node_key))
    contributions = seeds.select(
        *node_key, lit(1.0).alias("score"), lit(1.0).alias("wave")
    )
    delta_sums = {
        verdict: F.sum(when(col("verdict") == verdict, col("wave")))
        for verdict in (ALLOW, BLOCK)
    }
    for iteration in count(1):
        state, metrics = materialize_with_metrics(
            contributions.groupBy(*node_key).agg(
                F.sum("score").alias("score"), F.sum("wave").alias("wave")
            ),
            iteration,
            **delta_sums,
            row_count=F.count("*"),
            text_bytes=F.sum(octet_length("host")),
        )
        if all((metrics[verdict] or 0) < config.tolerance for verdict in delta_sums):
            return state.drop("wave")
        frontier = broadcast_if_small(
            state.where("wave > 0"), metrics["row_count"], metrics["text_bytes"]
        )
        messages = weighted_edges.join(frontier, node_key).selectExpr(
            "verdict", "dst", "wave * share", "wave * share"
        )
        contributions = state.withColumn("wave", lit(0.0)).union(messages)


def _get_host_verdicts(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Count total, allowed and blocked URLs per `src` and `host`. `crawled` separates page URLs from outbound links."""
    links = regexp_extract_all(coalesce("html", lit("")), lit(ABSOLUTE_LINK_PATTERN))
    urls = concat(
        array(col("url").cast("string")),
        transform(links, lambda link: concat(lit("://"), link)),
    )
    return (
        _apply_url_rules(
            pages.select(
                extract_host(col("url")).alias("src"),
                posexplode(urls).alias("place", "url"),
            ),
            rules,
        )
        .where("host != ''")
        .groupBy("src", "host", (col("place") == 0).alias("crawled"))
        .agg(
            F.count("*").alias("urls"),
            count_if(col("ruling.verdict") == ALLOW).alias("allowed"),
            count_if(col("ruling.verdict") == BLOCK).alias("blocked"),
        )
    )


def _select_seed_hosts(verdict_counts: DataFrame) -> DataFrame:
    """Select hosts with a majority verdict across their crawled pages or, if they have none, their inbound links."""
    majority = when(2 * F.sum("allowed") > F.sum("urls"), ALLOW).when(
        2 * F.sum("blocked") > F.sum("urls"), BLOCK
    )
    return (
        verdict_counts.groupBy("host", "crawled")
        .agg(majority.alias("verdict"))
        .groupBy("host")
        .agg(max_by("verdict", "crawled").alias("verdict"))
        .where("verdict IS NOT NULL")
    )


def _apply_url_rules(df: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    host, path = col("host"), col("path")
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.name), -len(rule.host), rule.verdict != BLOCK),
        )
    ]
    return df.withColumns(
        {"host": extract_host(col("url")), "path": extract_path(col("url"))}
    ).withColumn(
        "ruling",
        coalesce(*rule_matches, lit(None).cast("STRUCT<rule STRING, verdict STRING>")),
    )
