import random
import re
from collections import Counter, defaultdict
from math import nan

import pytest
from pyspark.sql.functions import col

from reelyard.llm.mixing import (
    MixConfig,
    compute_sample_counts,
    mix_documents,
    prose_ratio,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, prose, table, split_words
from tests.support.tables import to_multiset, get_executed_plan, create_df

RECIPE = MixConfig((5, 2, 1))


def allocate_budget(sizes, weights, budget, max_epochs):
    """Allocate the budget by weight, capping each source at `max_epochs` and redistributing the excess."""
    targets = {}
    while len(targets) < len(sizes):
        remaining = [source for source in sizes if source not in targets]
        shares = {
            s: (budget - sum(targets.values()))
            * weights[s]
            / sum(weights[s] for s in remaining)
            for s in remaining
        }
        targets |= {
            s: max_epochs * sizes[s]
            for s in remaining
            if shares[s] > max_epochs * sizes[s]
        } or shares
    return targets


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = ["big"] * 300 + ["", "Z"] * 8 + ["～", "😀", None] * 40
    texts = [
        *EDGE_CASE_TEXTS,
        prose(rng, 3000),
        *(prose(rng, rng.randint(1, 40)) for _ in sources),
    ]
    rows = [
        (n, text, None, source) for n, (text, source) in enumerate(zip(texts, sources))
    ]
    return [*rows, rows[-1], (None, "no id", None, "Z"), (999, None, None, "silent")]


@pytest.fixture(scope="module")
def allotted(spark, rows):
    return compute_sample_counts(
        table(spark, "documents", rows), RECIPE, prose_ratio(col("text"))
    )


def test_sampled_size_per_source_is_within_half_a_document_of_target(rows, allotted):
    rows_by_source = defaultdict(list)
    source_by_doc_id = {row[0]: row[3] for row in rows}
    for row in allotted.collect():
        rows_by_source[source_by_doc_id[row.doc_id]].append(row)
    assert to_multiset(allotted.select("doc_id", "size")) == to_multiset(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    weights = dict(
        zip(["", "Z", "big", "silent", "～", "😀", None], [5, 2, 1, 5, 2, 1, 5])
    )
    targets = allocate_budget(sizes, weights, sum(sizes.values()), 3)
    assert targets[""] == 3 * sizes[""] and targets["big"] < sizes["big"]
    for source, source_rows in rows_by_source.items():
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(targets[source]))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(row.size for row in source_rows) / 2
        )
        epochs = targets[source] // (sizes[source] or 1)
        assert {row.copies for row in source_rows} <= {epochs, min(epochs + 1, 3)}


def test_mix_replicates_rows_by_sample_count_regardless_of_input_order(
    spark, as_on_a_cluster, rows, allotted
):
    docs_df = table(spark, "documents", rows[::-1])
    mixed_df = mix_documents(docs_df, RECIPE, prose_ratio(col("text")))
    copies = {row.doc_id: row.copies for row in allotted.collect()}
    assert mixed_df.columns == docs_df.columns
    assert to_multiset(mixed_df) == to_multiset(
        row for row in docs_df.collect() for _ in range(copies[row.doc_id])
    )


def test_plan_has_no_python_udfs(allotted):
    assert not re.search("EvalPython|InArrow|InPandas", get_executed_plan(allotted))


def test_sampling_is_weighted_by_quality_and_excludes_unconfigured_sources(spark):
    qualities = [4.0, 1.0, 0.0, -1.0, nan, None]
    rows = [
        (n, "word", "named" if n < 12_000 else "other", qualities[n % 6])
        for n in range(12_500)
    ]
    docs_df = create_df(
        spark, rows, "doc_id BIGINT, text STRING, source STRING, quality DOUBLE"
    )
    sampled = mix_documents(
        docs_df, MixConfig({"named": 1, "absent": 9}, budget=0.04), col("quality")
    ).collect()
    counts = Counter(row.quality for row in sampled)
    assert len(sampled) == 500 and {row.source for row in sampled} == {"named"}
    assert counts.keys() == {4.0, 1.0} and 3 < counts[4.0] / counts[1.0] < 5


def test_symbols_and_digits_lower_prose_ratio(spark):
    texts_df = create_df(
        spark, [("Oui, l'été.",), ("a#1|",), ("",), (None,)], "text STRING"
    )
    assert [row[0] for row in texts_df.select(prose_ratio(col("text"))).collect()] == [
        1.0,
        0.25,
        None,
        None,
    ]
