import random
from fractions import Fraction
from itertools import combinations

import pytest

from reelyard.operators import overlap
from reelyard.operators.overlap import find_top_overlaps
from reelyard.operators.sets import find_similar_sets, compute_union_sizes
from tests.support.one_by_one import top_k_by_score
from tests.support.tables import to_multiset, create_df, settings
from tests.support.work import work_done


def random_sets(rng, num_sets, num_elements, max_size):
    """Generate random sets skewed towards the first few elements, plus some duplicate sets."""
    weights = [1 / (rank + 1) ** 1.3 for rank in range(num_elements)]
    sets = [
        set(rng.choices(range(num_elements), weights, k=rng.randint(1, max_size)))
        for _ in range(num_sets)
    ]
    return dict(enumerate(sets + sets[:1] * 12))


@pytest.mark.parametrize(
    ("seed", "crowd", "short"),
    [(1, 1000, 6), (2, 25, 6), (3, 4, 6), (4, 0, 6), (5, 4, 2)],
)
def test_top_overlaps_match_brute_force(spark, monkeypatch, seed, crowd, short):
    monkeypatch.setattr(overlap, "SHORT_PROFILE", short)
    rng, k = random.Random(seed), 3
    weights = [rng.choice([-7, 4]), 5, 0, -2, *(rng.randint(1, 9) for _ in range(26))]
    profiles = {
        entity: {f: rng.choice([1, 1, 1, 2]) for f in features}
        for entity, features in random_sets(rng, 140, 30, 5).items()
    }
    expected = []
    for probe, probe_counts in profiles.items():
        scores = {}
        for target, target_counts in profiles.items():
            matches = {
                f: probe_counts[f] * (target_counts[f] - (probe == target))
                for f in probe_counts.keys() & target_counts.keys()
            }
            if any(matches.values()):
                scores[target] = sum(weights[f] * n for f, n in matches.items())
        expected += [
            (probe, target, scores[target], rank)
            for rank, target in enumerate(top_k_by_score(scores, k), 1)
        ]
    rows = [
        (entity, feature, count)
        for entity, features in profiles.items()
        for feature, count in features.items()
    ]
    probes = [
        (entity, feature, count * weights[feature], entity)
        for entity, feature, count in rows
    ]
    result = find_top_overlaps(
        create_df(
            spark, probes, "probe BIGINT, feature BIGINT, weight BIGINT, own BIGINT"
        ),
        create_df(spark, rows, "target BIGINT, feature BIGINT, count BIGINT"),
        k,
        crowd,
    )
    assert to_multiset(result) == to_multiset(expected)


def test_hot_feature_does_not_cause_join_explosion(spark):
    features = spark.range(100_000).selectExpr("id", "0L AS feature", "1L AS amount")
    probes = features.selectExpr("*", "id").toDF("probe", "feature", "weight", "own")
    top_matches = find_top_overlaps(
        probes, features.toDF("target", "feature", "count"), 1
    )
    assert to_multiset(top_matches.groupBy("target").count()) == to_multiset(
        [(0, 99_999), (1, 1)]
    )


def test_target_list_is_not_shuffled_per_probe(spark, tmp_path):
    ids = sorted(random.Random(7).sample(range(2**62), 500))
    targets = create_df(
        spark,
        [(target, 0, 1) for target in ids],
        "target BIGINT, feature BIGINT, count BIGINT",
    )
    probes = targets.selectExpr("*", "target").toDF("probe", "feature", "weight", "own")
    # With few partitions, shuffle compression would hide the duplicated lists.
    with settings(spark, {"spark.sql.shuffle.partitions": "200"}), work_done(
        spark, tmp_path
    ) as metrics:
        top_matches = find_top_overlaps(probes, targets, 1).collect()
    assert to_multiset(top_matches) == to_multiset(
        (probe, ids[probe == ids[0]], 1, 1) for probe in ids
    )
    assert metrics.shuffled_bytes < len(ids) ** 2


@pytest.mark.parametrize("threshold", [Fraction(1, 5), Fraction(1, 2), Fraction(1)])
def test_similar_sets_match_brute_force(spark, as_on_a_cluster, threshold):
    sets = random_sets(random.Random(5), 150, 200, 14)
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    members = create_df(
        spark,
        [(set_id, element) for set_id in sets for element in sets[set_id]],
        "id BIGINT, element BIGINT",
    )
    assert to_multiset(find_similar_sets(members, threshold)) == to_multiset(expected)


@pytest.mark.parametrize("crowd", [1000, 8, 0])
def test_union_sizes_match_brute_force(spark, crowd):
    rng = random.Random(6)
    ids_by_chooser = random_sets(rng, 60, 25, 4)
    ids_by_element = random_sets(rng, 90, 25, 4)
    sizes = {
        chooser: sum(
            bool(ids & containing_ids) for containing_ids in ids_by_element.values()
        )
        for chooser, ids in ids_by_chooser.items()
    }
    result = compute_union_sizes(
        create_df(
            spark,
            [
                (chooser, set_id)
                for chooser in ids_by_chooser
                for set_id in ids_by_chooser[chooser]
            ],
            "chooser INT, id BIGINT",
        ),
        create_df(
            spark,
            [
                (element, set_id)
                for element in ids_by_element
                for set_id in ids_by_element[element]
            ],
            "element INT, id BIGINT",
        ),
        crowd,
    )
    assert dict(result.collect()) == {
        chooser: size for chooser, size in sizes.items() if size
    }
