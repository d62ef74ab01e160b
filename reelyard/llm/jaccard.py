"""Exact Jaccard similarity join on shingle sets, using prefix, length, positional and suffix filters (PPJoin+).

Identical sets are deduplicated, then bucketed by their prefix tokens (rarest first). Only sets that share a bucket are
compared. `find_similar_pairs` returns every link. When only the connected components are needed, pairs that are already
connected can be skipped, and the join runs in two rounds. The first compares each set with the most central set in each
of its buckets, which connects large clusters of near-duplicates at linear cost. The second compares every pair that
shares a bucket and is still unconnected, so no link between groups is missed. Neither mode verifies a pair twice.
"""

from fractions import Fraction
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    posexplode,
    struct,
    xxhash64,
)

from reelyard.llm.shingles import build_ordered_shingle_sets
from reelyard.llm.tasks import Columns, map_batches
from reelyard.operators.components import connected_components
from reelyard.operators.joins import broadcast_if_small, lookup
from reelyard.operators.lineage import (
    materialize_with_count,
    materialize_with_metrics,
    stored,
    store_with_metrics,
)

BLOCK_SETS = 1000
SUFFIX_FILTER_DEPTH = 2


def find_similar_groups(
    docs: DataFrame, size: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster documents (`doc_id`, `text`) whose `size`-word shingle sets have Jaccard similarity >= `threshold`.

    Returns each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component. Texts that
    are null or have no words match nothing. Duplicate rows are kept. A row with a null id is matched as usual but never
    supplies the component id. Other columns are ignored, and empty input gives an empty result.
    """
    members = _assign_groups(docs, size, threshold)
    labelled = members.where("label IS NOT NULL")
    component_ids = labelled.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return (
        lookup(labelled, component_ids, "label")
        .unionByName(
            members.where("label IS NULL").withColumn("component_id", col("doc_id"))
        )
        .select("doc_id", "n_shingles", "component_id")
    )


class SimilarPairs(NamedTuple):
    """The result of a similarity join. Documents with identical shingle sets share a `set_id`.

    `members` has each row's `doc_id`, `n_shingles` and `set_id`. `links` has one row per matching pair of distinct
    sets: `set_id`, `other_set_id` (the greater of the two) and their `similarity`.
    """

    members: DataFrame
    links: DataFrame

    def per_document(self) -> DataFrame:
        """Return `members` with `n_links`: the number of other rows each row matches, including exact duplicates."""
        assigned = self.members.where("set_id IS NOT NULL")
        row_counts = assigned.groupBy("set_id").agg(count("*").alias("rows"))
        edges = self.links.selectExpr(
            "stack(2, set_id, other_set_id, other_set_id, set_id) AS (set_id, other)"
        )
        link_counts = (
            lookup(edges, row_counts.toDF("other", "rows"), "other")
            .select("set_id", "rows")
            .union(row_counts)
            .groupBy("set_id")
            .agg((F.sum("rows") - 1).alias("n_links"))
        )
        singletons = self.members.where("set_id IS NULL").withColumn("n_links", lit(0))
        return singletons.unionByName(lookup(assigned, link_counts, "set_id"))


def find_similar_pairs(
    docs: DataFrame, size: int = 5, threshold: float = 0.8
) -> SimilarPairs:
    """Find all pairs of similar shingle sets. See `find_similar_groups` for the matching rule and edge cases.

    A row with a null `set_id` has no duplicates or links. Exact duplicates add no pairs, but a cluster of
    near-duplicates produces a quadratic number of links. For deduplication, groups are sufficient and scale linearly.
    """
    ratio = _parse_threshold(size, threshold)
    rows = stored(build_ordered_shingle_sets(docs, size, ratio))
    sets, postings = _build_prefix_index(rows.where("node IS NOT NULL"))
    candidates = _find_cross_group_pairs(
        stored(postings).withColumn("label", col("node")), ratio
    )
    links = _verified(_filter_candidate_pairs(candidates, ratio), sets, ratio).where(
        "linked"
    )
    return SimilarPairs(
        rows.selectExpr("doc_id", "n_shingles", "node AS set_id"),
        stored(links.selectExpr("src AS set_id", "dst AS other_set_id", "similarity")),
    )


def drop_near_duplicates(
    docs: DataFrame, size: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id (nulls last), unchanged, from each group that `find_similar_groups` finds.

    Rows with the same id and text are also deduplicated, even if the text has no words.
    """
    keys = (
        _assign_groups(docs, size, threshold)
        .groupBy("label", struct("doc_id", "text_hash").alias("key"))
        .count()
    )
    labelled = keys.where("label IS NOT NULL")
    min_keys = labelled.groupBy("label").agg(
        min_by("key", struct(col("key.doc_id").isNull(), "key")).alias("first")
    )
    duplicates, metrics = materialize_with_metrics(
        lookup(labelled, min_keys, "label")
        .unionByName(keys.where("label IS NULL").withColumn("first", col("key")))
        .where("key != first OR count > 1")
        .selectExpr("key", "key = first AS stays_once"),
        keys=count("*"),
        repeated=count_if("stays_once"),
    )
    join_key = struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )
    rows = docs.select(struct("*").alias("row"), join_key.alias("key"))
    duplicates = broadcast_if_small(duplicates, metrics["keys"])
    deduped = rows.join(duplicates, "key", "left_anti")
    if metrics["repeated"]:
        deduped = deduped.unionByName(
            rows.join(
                duplicates.where("stays_once"), "key", "left_semi"
            ).dropDuplicates(["key"])
        )
    return deduped.select("row.*")


def hamming_lower_bound(
    x: np.ndarray, y: np.ndarray, depth: int = SUFFIX_FILTER_DEPTH
) -> int:
    """Return a lower bound on the size of the symmetric difference of two ascending token arrays.

    Tokens on opposite sides of a pivot can't match, so each side contributes at least its difference in length.
    """
    if not (depth and len(x) and len(y)):
        return abs(len(x) - len(y))
    mid = len(y) // 2
    split = int(x.searchsorted(y[mid]))
    pivot_found = int(split < len(x) and x[split] == y[mid])
    left_bound = hamming_lower_bound(x[:split], y[:mid], depth - 1)
    return (
        left_bound
        + hamming_lower_bound(x[split + pivot_found :], y[mid + 1 :], depth - 1)
        + 1
        - pivot_found
    )


def _parse_threshold(size: int, threshold: float) -> Fraction:
    if size < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must be above 0 and at most 1"
        )
    return Fraction(threshold).limit_denominator(10_000)


def _assign_groups(docs: DataFrame, size: int, threshold: float) -> DataFrame:
    """Assign each row a group `label`, or null if its set is too dissimilar from all others to be in a group."""
    ratio = _parse_threshold(size, threshold)
    sets = stored(build_ordered_shingle_sets(docs, size, ratio))
    joinable = sets.where("node IS NOT NULL")
    labelled = _with_group_labels(joinable, _compute_group_labels(joinable, ratio))
    rows = labelled.unionByName(sets.where("node IS NULL"), allowMissingColumns=True)
    return rows.select("doc_id", "text_hash", "n_shingles", "label")


def _build_prefix_index(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct shingle sets and an inverted index with one posting per prefix token of each set."""
    sets = stored(
        rows.selectExpr(
            "node", "n_shingles AS size", "unique", "prefix", "shared"
        ).dropDuplicates(["node"])
    )
    postings = sets.select("*", posexplode("prefix").alias("place", "token"))
    return sets, postings.selectExpr(
        "token", "unique + place AS position", "size", "node"
    )


def _compute_group_labels(rows: DataFrame, ratio: Fraction) -> DataFrame:
    sets, postings = _build_prefix_index(rows)
    # Represent each bucket by the set with the fewest rarer tokens, as the others are most likely variants of it.
    buckets = (
        postings.groupBy("token")
        .agg(F.min(_posting_struct()).alias("a"), count("*").alias("sets"))
        .where("sets > 1")
    )
    postings = stored(lookup(postings, buckets.drop("sets"), "token"))

    first_round = stored(
        _verified(
            _filter_candidate_pairs(postings.withColumn("b", _posting_struct()), ratio),
            sets,
            ratio,
        )
    )
    labels = _find_components(first_round)
    pairs = _filter_candidate_pairs(
        _find_cross_group_pairs(_with_group_labels(postings.drop("a"), labels), ratio),
        ratio,
    )
    second_round, metrics = store_with_metrics(
        _verified(pairs.join(first_round, ["src", "dst"], "left_anti"), sets, ratio),
        links=count_if("linked"),
    )
    return (
        _find_components(first_round.union(second_round))
        if metrics["links"]
        else labels
    )


def _posting_struct() -> Column:
    return struct("position", "size", "node")


def _find_components(verified_pairs: DataFrame) -> DataFrame:
    return broadcast_if_small(
        *materialize_with_count(connected_components(verified_pairs.where("linked")))
    )


def _with_group_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    return rows.join(labels, "node", "left").withColumn(
        "label", coalesce("label", "node")
    )


def _find_cross_group_pairs(postings: DataFrame, ratio: Fraction) -> DataFrame:
    """Pair postings `a` and `b` that share a bucket but belong to different groups, where `a` is the smaller set.

    Buckets are split into blocks, with those outside the bucket's largest group numbered first. Blocks within that
    group are never joined to each other, and every other pair of blocks gets its own join key.
    """
    mixed_buckets = (
        postings.groupBy("token", "label")
        .count()
        .groupBy("token")
        .agg(
            F.max(struct("count", "label")).alias("largest"),
            F.sum("count").alias("sets"),
        )
        .where("sets > largest.count")
        .select(
            "token",
            col("largest.label").alias("largest"),
            F.ceil((col("sets") - col("largest.count")) / BLOCK_SETS).alias(
                "outer_blocks"
            ),
            F.ceil(col("largest.count") / BLOCK_SETS).alias("inner_blocks"),
        )
    )
    entries = stored(lookup(postings, mixed_buckets, "token")).selectExpr(
        "*",
        "if(label = largest, outer_blocks + pmod(node, inner_blocks), pmod(node, outer_blocks)) AS block",
        "explode(sequence(0, outer_blocks + if(label = largest, 0, inner_blocks) - 1)) AS partner",
    )
    # The smaller set of a pair needs at least as much overlap as it would with a set of equal size.
    smaller = entries.where(
        _meets_threshold(col("size") - col("position"), 2 * col("size"), ratio)
    )
    left = smaller.select("token", "block", "partner", "label", _posting_struct()).toDF(
        "token", "i", "j", "a_label", "a"
    )
    right = entries.select(
        "token", "partner", "block", "label", _posting_struct()
    ).toDF("token", "i", "j", "b_label", "b")
    return left.join(right, ["token", "i", "j"]).where(
        "a_label != b_label AND (a.size, a.node) < (b.size, b.node)"
    )


def _filter_candidate_pairs(candidates: DataFrame, ratio: Fraction) -> DataFrame:
    """Return the distinct (`src`, `dst`) pairs that pass the length and positional filters, each with a shared `token`.

    The positional filter assumes that no earlier token is shared, which holds in the first bucket a pair shares.
    """
    sizes = col("a.size"), col("b.size")
    length_filter = (
        least(*sizes) * ratio.denominator >= greatest(*sizes) * ratio.numerator
    )
    max_overlap = least(
        col("a.size") - col("a.position"), col("b.size") - col("b.position")
    )
    return (
        candidates.where("a.node != b.node")
        .where(length_filter & _meets_threshold(max_overlap, sum(sizes), ratio))
        .groupBy(
            least("a.node", "b.node").alias("src"),
            greatest("a.node", "b.node").alias("dst"),
        )
        .agg(F.min("token").alias("token"))
    )


def _meets_threshold(overlap: Column, total_size: Column, ratio: Fraction) -> Column:
    return overlap * ratio.denominator >= (total_size - overlap) * ratio.numerator


def _verified(pairs: DataFrame, sets: DataFrame, ratio: Fraction) -> DataFrame:
    pairs, pair_count = materialize_with_count(pairs)
    pair_nodes = broadcast_if_small(
        pairs.select(explode(array("src", "dst")).alias("node")), 2 * pair_count
    )
    sets = sets.select("node", "size", "shared").join(pair_nodes, "node", "left_semi")
    for side in ("src", "dst"):
        pairs = pairs.join(sets.toDF(side, f"{side}_size", f"{side}_shared"), side)
    inputs = pairs.select(
        "src", "dst", "token", "src_size", "dst_size", "src_shared", "dst_shared"
    )
    scored_pairs = map_batches(
        inputs,
        partial(_verify_pairs, ratio=ratio),
        "src LONG, dst LONG, similarity DOUBLE",
    )
    return scored_pairs.withColumn("linked", col("similarity").isNotNull())


def _verify_pairs(batch: pa.RecordBatch, ratio: Fraction) -> Columns:
    """Return each pair with its Jaccard similarity, or None if it is below the threshold."""
    min_overlap_ratio = ratio / (1 + ratio)
    similarities = []
    for token, x_size, y_size, *buffers in zip(
        *(column.to_pylist() for column in batch.columns[2:])
    ):
        x, y = (np.frombuffer(buffer, "<i8") for buffer in buffers)
        min_overlap = ceil(min_overlap_ratio * (x_size + y_size))
        i = int(x.searchsorted(token, "right"))
        j = int(y.searchsorted(token, "right"))
        max_overlap = (
            min(i, j)
            + (len(x) - i + len(y) - j - hamming_lower_bound(x[i:], y[j:])) // 2
        )
        overlap = (
            len(np.intersect1d(x, y, assume_unique=True))
            if max_overlap >= min_overlap
            else 0
        )
        similarities.append(
            overlap / (x_size + y_size - overlap) if overlap >= min_overlap else None
        )
    return batch["src"], batch["dst"], similarities
