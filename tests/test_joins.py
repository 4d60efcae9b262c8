from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from tallyhouse.operators import joins
from tallyhouse.operators.countries import CountryCodes, country_dimension
from tests.helpers import assert_rows, frame, explain_plan


def country_codes(spark) -> CountryCodes:
    countries = [
        (1, "AA", "ALPHA", "AAA"),
        (2, "BB", "BETA", None),
        (3, "CC", "A AND B", "CCC"),
    ]
    aliases = [
        ("Alpha", "Alfa"),
        ("Alpha", "Alfa"),
        ("Gone", "Alfa"),
        ("Beta", "B"),
        (None, None),
    ]
    return CountryCodes(
        country_dimension(
            frame(spark, "id int, iso string, name string, iso3 string", countries)
        ),
        frame(spark, "canonical_name string, alias_name string", aliases),
    )


def test_country_lookup_matches_exactly_without_dropping_or_duplicating_rows(spark):
    expected = [
        ("Alfa", "AAA", True),
        ("Alpha", None, False),
        ("alfa", None, False),
        ("B", None, True),
        ("A And B", "CCC", True),
        (None, None, False),
    ]
    facts_df = frame(spark, "country string", [row[:1] for row in expected])
    assert_rows(
        country_codes(spark).attach(facts_df, "country", matched="matched"), expected
    )
    by_name_df = country_codes(spark).attach(facts_df, "country", by="name").dropna()
    assert_rows(by_name_df, [("Alpha", "AAA"), ("A And B", "CCC")])


def test_lookup_is_broadcast_only_within_size_limit(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    facts_df = frame(spark, "country string", [("Alfa",)])
    assert "BroadcastHashJoin" in explain_plan(
        country_codes(spark).attach(facts_df, "country")
    )
    settings(joins.BROADCAST_LIMIT_SETTING, 10)
    shuffled_df = country_codes(spark).attach(facts_df, "country")
    assert "BroadcastHashJoin" not in explain_plan(shuffled_df)
    assert_rows(shuffled_df, [("Alfa", "AAA")])


@pytest.fixture
def no_broadcasts(settings):
    settings(joins.BROADCAST_LIMIT_SETTING, 0)
    settings(joins.ROWS_PER_SALT_SETTING, 5)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.enabled", False)


def assert_spread_over_tasks(result_df, expected) -> None:
    rows = result_df.select("*", spark_partition_id()).collect()
    assert_rows([row[:-1] for row in rows], expected)
    assert max(Counter(row[-1] for row in rows).values()) < len(rows) / 2


def test_country_lookup_salts_skewed_key_when_too_large_to_broadcast(
    spark, no_broadcasts
):
    expected = [(n, "Alfa", "AAA", True) for n in range(300)]
    expected += [(300, "B", None, True), (301, None, None, False)]
    facts_df = frame(spark, "id int, country string", [row[:2] for row in expected])
    enriched_df = country_codes(spark).attach(facts_df, "country", matched="matched")
    assert_spread_over_tasks(enriched_df, expected)


def test_as_of_join_salts_skewed_key_when_timeline_is_too_large_to_broadcast(
    spark, no_broadcasts
):
    timeline_df = frame(
        spark, "key string, start int, value int", [("a", 0, 1), ("a", 150, 2)]
    )
    expected = [(n, "a", n // 150 * 150, n // 150 + 1) for n in range(300)]
    expected += [(-1, "a", None, None), (5, "b", None, None), (5, None, None, None)]
    facts_df = frame(spark, "year int, key string", [row[:2] for row in expected])
    assert_spread_over_tasks(
        joins.join_as_of(facts_df, timeline_df, "key", "year", "start"), expected
    )


def test_salted_join_distributes_hot_key_and_matches_unsalted_join(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    left_df = spark.range(90).selectExpr("if(id < 60, 0, id) AS key", "id AS a")
    right_df = left_df.toDF("key", "b")
    joined_df = joins.salted_join(left_df, right_df, ["key"], rows_per_share=5)
    assert_rows(joined_df, left_df.join(right_df, "key").collect())
    key_partitions = joined_df.select("key", spark_partition_id()).collect()
    assert len({partition_id for key, partition_id in key_partitions if key == 0}) > 1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_matches_plain_join_above_broadcast_limit(spark, settings, how):
    settings(joins.BROADCAST_LIMIT_SETTING, 10)
    settings(joins.ROWS_PER_SALT_SETTING, 5)
    df = spark.range(90).selectExpr("nullif(if(id < 60, id % 3, id), 2) AS key", "id")
    lookup_df = spark.range(1, 70).selectExpr("id AS key", "-id AS found")
    assert_rows(
        joins.lookup_join(df, lookup_df, ["key"], how),
        df.join(lookup_df, "key", how).collect(),
    )


def test_group_aggregates_include_null_keys(spark):
    df = spark.range(3000).selectExpr("nullif(id % 3, 0) AS key", "id")
    aggregates = {"size": (F.sum, lit(1)), "top": (F.max, col("id"))}
    expected = [(n % 3 or None, n, 1000, 2997 + n % 3) for n in range(3000)]
    assert_rows(joins.with_group_aggregates(df, ["key"], aggregates, ["id"]), expected)


def test_as_of_join_matches_latest_effective_period(spark):
    timeline_df = frame(
        spark, "key string, start int, value int", [("a", 2000, 1), ("a", 2010, 2)]
    )
    expected = [
        ("a", 1999, None, None),
        ("a", 2009, 2000, 1),
        ("a", 2010, 2010, 2),
        ("a", 2999, 2010, 2),
        ("a", None, None, None),
        (None, 2010, None, None),
    ]
    facts_df = frame(spark, "key string, year int", [row[:2] for row in expected])
    assert_rows(
        joins.join_as_of(facts_df, timeline_df, "key", "year", "start"), expected
    )
