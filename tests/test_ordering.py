import random

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, row_number

from capshare.operators import ordering
from capshare.operators.ordering import (
    with_row_numbers,
    with_running_totals,
    top_k_per_group,
    with_mean_ranks,
    with_lag,
    zip_rows,
)
from capshare.runtime import create_inline_df
from tests.helpers import assert_rows, get_final_plan

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def rows(spark):
    """Return randomly ordered rows with a hot key that spans most partitions, and a null key."""
    rng = random.Random(1)
    keys = rng.choices(["hot"] * 8 + ["a", "z", None], k=400)
    records = [(key, i, rng.randint(0, 5)) for i, key in enumerate(keys)]
    rng.shuffle(records)
    return create_inline_df(
        spark, records, "key string, id long, weight long"
    ).repartition(5)


def test_with_row_numbers(rows):
    expected_df = rows.select(
        "*",
        row_number().over(Window.orderBy("key", "id")) - 1,
        row_number().over(Window.partitionBy("key").orderBy("id")) - 1,
    )
    assert_rows(with_row_numbers(rows, ["id"], by=["key"]), expected_df.collect())
    assert with_row_numbers(rows.where("id < 0"), ["id"]).isEmpty()


def test_with_row_numbers_limits_group_count_but_not_block_count(rows, monkeypatch):
    monkeypatch.setattr(ordering, "SMALL_ROWS", 4)
    assert (
        with_row_numbers(rows, ["id"], by=["key"]).select("pos").distinct().count()
        == 400
    )
    with pytest.raises(ValueError, match="has over"):
        with_row_numbers(rows, ["key"], by=["id"])


def test_with_running_totals(rows):
    window = Window.partitionBy("key")
    preceding_sum = F.sum("weight").over(window.orderBy("id")) - col("weight")
    expected_df = rows.select("*", preceding_sum, F.sum("weight").over(window))
    assert_rows(
        with_running_totals(rows, ["key"], "id", ["weight"]), expected_df.collect()
    )


def test_with_lag(rows):
    expected_df = rows.select(
        "*", lag("weight").over(Window.partitionBy("key").orderBy("id"))
    )
    assert_rows(
        with_lag(rows, ["key"], ["id"], "weight", "previous"), expected_df.collect()
    )


def test_with_mean_ranks(rows):
    non_null_df = rows.dropna()
    pdf = pd.DataFrame(non_null_df.collect(), columns=non_null_df.columns)
    ranks = pdf.groupby("key")[["weight", "id"]].rank()
    ranked_df = with_mean_ranks(non_null_df, ["key"], ["weight", "id"])
    expected = zip(pdf.id, ranks.weight, ranks.id)
    assert_rows(ranked_df.select("id", "weight_rank", "id_rank"), expected)


def test_zip_rows_pads_shorter_side_with_nulls(spark):
    left_df = create_inline_df(spark, [("b",), ("é",), ("B",)], "name string")
    right_df = create_inline_df(spark, [("x",)], "name string")
    zipped_df = zip_rows(left_df, ["name"], right_df, ["name"])
    assert_rows(zipped_df, [(0, "B", "x"), (1, "b", None), (2, "é", None)])


def test_top_k_per_group_applies_limit_before_shuffle(rows):
    top_df = top_k_per_group(rows, ["key"], [desc("id")], 3)
    assert top_df.groupBy("key").count().select("count").distinct().collect() == [(3,)]
    assert "row_number(), 3, Partial" in get_final_plan(top_df)
