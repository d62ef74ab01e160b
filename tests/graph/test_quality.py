import random

from reelyard.graph import quality
from reelyard.plans.folders import open_graph
from tests.support.tables import to_multiset, write_tables
from tests.support.work import work_done


def test_records_are_classified_without_collecting_to_driver(spark, tmp_path):
    rng, row_count = random.Random(1), 40_000
    folder = write_tables(
        tmp_path / "in",
        episode_rows=[(n, str(n)) for n in range(row_count)],
        character_rows=[(n, str(n), rng.randbytes(24).hex()) for n in range(row_count)],
    )
    with work_done(spark, tmp_path) as metrics:
        summary = quality.summarize_outcomes(
            quality.classify_records(open_graph(spark, folder))
        ).collect()
    assert to_multiset(row[:3] for row in summary) == to_multiset(
        (name, "first", row_count) for name in ("episode_rows", "character_rows")
    )
    assert metrics.collected_bytes < 24 * row_count
