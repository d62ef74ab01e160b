from pyspark.sql.functions import col

from reelyard.operators.joins import (
    BROADCAST_BYTES,
    broadcast_if_small,
    find_hot_keys,
    flagged,
    lookup,
)
from tests.support.tables import (
    SMALL_PARTITIONS_CONF,
    to_multiset,
    get_executed_plan,
    create_df,
    settings,
)


def test_lookup_uses_skew_join_against_aggregate(spark, as_on_a_cluster):
    facts_df = spark.range(0, 20_000, numPartitions=8).selectExpr(
        "if(id % 5 = 0, id, 17) AS key", "xxhash64(id) AS load"
    )
    counts_df = spark.range(20_000).groupBy((col("id") % 19_000).alias("key")).count()
    with settings(spark, SMALL_PARTITIONS_CONF):
        assert "skew=true" not in get_executed_plan(facts_df.join(counts_df, "key"))
        assert "skew=true" in get_executed_plan(lookup(facts_df, counts_df, "key"))


def test_only_small_tables_are_broadcast(spark, as_on_a_cluster):
    def is_broadcast(**size_stats):
        return "Broadcast" in get_executed_plan(
            spark.range(9).join(broadcast_if_small(spark.range(9), **size_stats), "id")
        )

    assert is_broadcast(row_count=9)
    assert not is_broadcast(row_count=BROADCAST_BYTES)
    assert not is_broadcast(row_count=9, text_bytes=BROADCAST_BYTES)


def test_membership_flag_is_false_for_null_key(spark):
    df = create_df(spark, [(1,), (2,), (None,)], "key INT")
    assert to_multiset(
        flagged(df, df.where("key IS DISTINCT FROM 2"), "in")
    ) == to_multiset([(1, True), (2, False), (None, False)])


def test_hot_keys_must_be_frequent_on_both_sides(spark):
    left_df, right_df = (
        create_df(spark, [(key,) for key in keys], "key STRING")
        for keys in ("aaabbbcc", "aaabbccc")
    )
    assert to_multiset(find_hot_keys(left_df, right_df, "key", 2)) == to_multiset(
        [("a",)]
    )
