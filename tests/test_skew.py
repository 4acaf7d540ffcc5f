"""Test that skew-aware operators match plain joins and windows and spread hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from seamark.operators.joins import lookup, with_parent, without_parent
from seamark.operators.ordering import KeyOrder, ids_from_position, number_rows
from seamark.operators.sizing import MIN_SLICE_SETTING
from tests.support.plans import get_executed_plan
from tests.support.tables import assert_same_rows, create_df, to_sorted_tuples

N_ROWS = 6000


@pytest.fixture(scope="module")
def wide(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set(MIN_SLICE_SETTING, "10")
    return session


@pytest.fixture(scope="module")
def skewed(wide):
    """Return a DataFrame whose rows are split evenly between one hot key, null keys and many other keys."""
    return wide.range(N_ROWS).selectExpr(
        "id",
        "case id % 3 when 0 then 7 when 1 then null else id % 500 end as key",
        "if(id % 11 = 0, null, timestamp_micros(pmod(xxhash64(id), 900) - 450)) as at",
        "if(id % 400 < 390, null, string(id)) as rare",
    )


def get_max_partition_size(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(wide, skewed, how):
    lookup_df = wide.range(300).selectExpr("id as key", "id * 2 as value")
    assert_same_rows(
        lookup(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


def test_lookup_spreads_hot_keys_across_partitions(wide, skewed):
    lookup_df = wide.range(300).selectExpr("id as key", "id * 2 as value")
    assert get_max_partition_size(skewed.join(lookup_df, "key", "left")) >= N_ROWS / 3
    assert get_max_partition_size(lookup(skewed, lookup_df, ["key"])) < N_ROWS / 8


@pytest.mark.parametrize(
    ("choose", "n_chosen"), [(with_parent, 10), (without_parent, 5)]
)
def test_large_parent_table_is_not_broadcast_despite_small_file_size(
    spark, tmp_path, choose, n_chosen
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    label_exprs = [f"'same' as label_{i}" for i in range(20)]
    session.range(0, 50_000, 1, 1).selectExpr("id", *label_exprs).write.parquet(
        str(tmp_path / "parents")
    )
    parent_df = session.read.parquet(str(tmp_path / "parents"))
    child_df = session.range(-5, 10)
    assert "Broadcast" not in get_executed_plan(choose(child_df, parent_df, "id"))
    assert choose(child_df, parent_df, "id").count() == n_chosen
    assert "Broadcast" in get_executed_plan(
        choose(child_df, parent_df.filter("id < 100"), "id")
    )


def test_key_order_scan_matches_plain_window(skewed):
    window = "over (partition by key order by at, id)"
    expected_df = skewed.selectExpr(
        "*",
        f"sum(id) {window} as total",
        f"lag(rare) ignore nulls {window} as earlier",
        f"lead(rare) ignore nulls {window} as later",
    )
    key_order = KeyOrder(skewed, ["key"], ["at", "id"])
    result_df = key_order.scan(
        skewed,
        totals={"total": "id"},
        before={"earlier": "rare"},
        after={"later": "rare"},
    )
    assert_same_rows(result_df, expected_df)


def test_hot_keys_are_split_across_window_partitions(skewed):
    slice_counts_df = (
        KeyOrder(skewed, ["key"], ["at", "id"])
        .sliced(skewed)
        .groupBy("key", "_slice")
        .count()
    )
    assert slice_counts_df.agg(F.max("count")).first()[0] < N_ROWS / 20


def test_rows_are_numbered_without_gaps(skewed):
    filtered_df = skewed.filter("id % 7 != 0")
    numbered_df = number_rows(
        filtered_df, ["id"], "number", after=100, like=skewed
    ).select("number", "id")
    assert to_sorted_tuples(numbered_df) == list(
        enumerate((value for value in range(N_ROWS) if value % 7), start=101)
    )


@pytest.mark.parametrize("positions", [[-5, 0, 9], [-(2**63), 0, 2**63 - 1]])
def test_ids_from_position_increase_monotonically_without_overflow(spark, positions):
    df = create_df(spark, "position bigint", zip(positions))
    ids = [
        row[1]
        for row in to_sorted_tuples(
            ids_from_position(df, "position", "id", like=df, after=40)
        )
    ]
    assert 40 < ids[0] < ids[1] < ids[2]
