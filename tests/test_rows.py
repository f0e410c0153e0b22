"""Tests for ranking, row numbering and joins on skewed data, where one hot key has a third of the rows."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import count, desc, spark_partition_id

from presslake.operators import rows
from presslake.schemas import LONG, STRING, record
from tests.support import create_df, collect_sorted_values

pytestmark = pytest.mark.usefixtures("many_tasks")

SKEWED_PAIRS = sorted(
    ("hot" if number % 3 == 0 else f"key{number % 17}", number) for number in range(600)
)


@pytest.fixture
def skewed(spark):
    shuffled_rows = [
        {"key": key, "number": number}
        for key, number in Random(0).sample(SKEWED_PAIRS, len(SKEWED_PAIRS))
    ]
    return create_df(spark, shuffled_rows, record(key=STRING, number=LONG)).repartition(
        5
    )


def test_first_per_key_applies_partial_limit_before_shuffle(skewed, capsys):
    first_rows_df = rows.first_per_key(skewed, ["key"], [desc("number")])
    assert dict(collect_sorted_values(first_rows_df, "key", "number")) == dict(
        SKEWED_PAIRS
    )
    first_rows_df.explain()
    assert "row_number(), 1, Partial" in capsys.readouterr().out


def test_row_numbers_are_consecutive_across_partitions(skewed):
    assert collect_sorted_values(
        rows.with_row_number(skewed, ["number"]), "number", "position"
    ) == [(n, n + 1) for n in range(600)]
    assert rows.with_row_number(skewed.filter("number < 0"), ["number"]).count() == 0


def test_hot_key_row_numbers_are_consecutive_across_partitions(skewed):
    keys = [key for key, _ in SKEWED_PAIRS]
    expected = [
        (key, number, i - keys.index(key) + 1)
        for i, (key, number) in enumerate(SKEWED_PAIRS)
    ]
    assert (
        collect_sorted_values(
            rows.with_row_number_per_key(skewed, "key", ["number"]),
            "key",
            "number",
            "position",
        )
        == expected
    )


def test_group_aggregates_distribute_hot_key_across_partitions(skewed):
    with_sizes_df = rows.with_group_aggregates(
        skewed, ["key"], spread_by="number", size=count("*")
    )
    actual = collect_sorted_values(
        with_sizes_df.withColumn("task", spark_partition_id()),
        "key",
        "number",
        "size",
        "task",
    )
    group_sizes = Counter(key for key, _ in SKEWED_PAIRS)
    assert [row[:3] for row in actual] == [
        (key, number, group_sizes[key]) for key, number in SKEWED_PAIRS
    ]
    assert len({partition_id for key, _, _, partition_id in actual if key == "hot"}) > 1


def test_salted_join_has_left_join_semantics(spark, skewed):
    names_by_key = {"hot": "H", "key1": "K", "absent": "A"}
    lookup_df = create_df(
        spark,
        [{"key": key, "name": name} for key, name in names_by_key.items()],
        record(key=STRING, name=STRING),
    )
    joined_df = rows.salted_join(skewed, lookup_df, "key", spread_by="number")
    assert collect_sorted_values(joined_df, "key", "number", "name") == [
        (key, number, names_by_key.get(key)) for key, number in SKEWED_PAIRS
    ]


def test_join_above_broadcast_threshold_salts_hot_key_without_aqe(spark, monkeypatch):
    monkeypatch.setattr(rows, "BROADCAST_BYTES", 10)
    no_aqe_session = spark.newSession()
    for name, value in {
        "adaptive.enabled": False,
        "autoBroadcastJoinThreshold": -1,
        "shuffle.partitions": 16,
    }.items():
        no_aqe_session.conf.set(f"spark.sql.{name}", value)
    fact_df = no_aqe_session.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    joined_df = rows.broadcast_or_salted_join(
        fact_df, no_aqe_session.range(30_000).toDF("key"), "key", spread_by="id"
    )
    partition_sizes = collect_sorted_values(
        joined_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 2 * 30_000 / 16
