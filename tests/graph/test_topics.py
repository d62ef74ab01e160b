import pytest

from reelyard.plans import episodes
from tests.support.tables import to_multiset, write_tables
from tests.support.work import work_done

EPISODES, PER_TOPIC = 1200, 400


@pytest.fixture
def three_topics(tmp_path):
    return write_tables(
        tmp_path / "in",
        episode_rows=[(n, str(n), f"{n:04d}") for n in range(EPISODES)],
        topic_rows=[
            (n, str(n // PER_TOPIC), "label", str(n), "1") for n in range(EPISODES)
        ],
    )


def expected_same_topic_top_ten():
    for episode_id in range(EPISODES):
        first_id = episode_id - episode_id % PER_TOPIC
        other_ids = [
            other_id
            for other_id in range(first_id, first_id + 11)
            if other_id != episode_id
        ]
        yield from (
            (episode_id, rank, other_id)
            for rank, other_id in enumerate(other_ids[:10], 1)
        )


def test_weighted_similar_episodes_avoids_shuffling_all_pairs(
    spark, three_topics, tmp_path
):
    with work_done(spark, tmp_path) as metrics:
        rows = episodes.weighted_similar_episodes(spark, three_topics).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        expected_same_topic_top_ten()
    )
    assert metrics.shuffled_rows < EPISODES * PER_TOPIC / 4


def test_similar_episodes_avoids_shuffling_all_pairs(spark, three_topics, tmp_path):
    with work_done(spark, tmp_path) as metrics:
        rows = episodes.similar_episodes(spark, three_topics).collect()
    assert to_multiset((*row[:2], int(row.other_title)) for row in rows) == to_multiset(
        expected_same_topic_top_ten()
    )
    assert metrics.shuffled_rows < EPISODES * PER_TOPIC / 4


@pytest.mark.parametrize(
    "job", [episodes.similar_episodes, episodes.weighted_similar_episodes]
)
def test_top_k_rows_are_shuffled_only_once(
    spark, as_on_a_cluster, three_topics, tmp_path_factory, job
):
    shuffled_rows_by_k = {}
    for k in (1, 21):
        with work_done(spark, tmp_path_factory.mktemp("work")) as metrics:
            rows = job(spark, three_topics, k).collect()
        assert [len(row.topics) for row in rows] == [1] * EPISODES * k
        shuffled_rows_by_k[k] = metrics.shuffled_rows
    assert shuffled_rows_by_k[21] - shuffled_rows_by_k[1] < 1.1 * EPISODES * 20
