"""Tests for window functions over groups that span many partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit, row_number

from rxlattice.operators.ordering import (
    SLICE_COLUMN,
    add_row_numbers,
    window_over_slices,
    assign_range_slices,
)
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def skewed(frame):
    rng = random.Random(3)
    positions = rng.sample(range(-(2**61), 2**62), 2000)
    keys = ["hot"] * 60 + [f"k{n}" for n in range(40)]
    records = [
        (rng.choice(keys), position, rng.choice([None, 1, -5, 9]))
        for position in positions
    ]
    return frame("key STRING, place BIGINT, value INT", records)


@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.parametrize("max_window_rows", [100, 2000])
def test_row_numbers_match_native_window(skewed, keys, max_window_rows):
    expected_col = row_number().over(Window.partitionBy(*keys).orderBy("place"))
    numbered_df = add_row_numbers(skewed, "n", ["place"], keys, max_window_rows)
    assert collect_sorted_rows(numbered_df, "place", "n") == collect_sorted_rows(
        skewed, "place", expected_col
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_total_lag_and_lead_match_native_window(skewed, keys):
    value = col("value")
    amount = coalesce("value", lit(0))
    filtered_df = assign_range_slices(skewed, ["place"], keys).filter(
        col(SLICE_COLUMN) != 2
    )
    result_df = window_over_slices(
        filtered_df,
        ["place"],
        keys,
        totals={"t": amount},
        previous={"p": value},
        following={
            "f": value,
        },
    )
    window = Window.partitionBy(*keys).orderBy("place")
    expected_cols = [
        function.over(window) for function in (F.sum(amount), lag(value), lead(value))
    ]
    assert collect_sorted_rows(
        result_df, "place", "t", "p", "f"
    ) == collect_sorted_rows(filtered_df, "place", *expected_cols)


def test_hot_key_is_spread_across_slices(skewed):
    slice_sizes = dict(
        assign_range_slices(skewed, ["place"], ["key"])
        .groupBy(SLICE_COLUMN)
        .count()
        .collect()
    )
    assert max(slice_sizes.values()) < 2000 / 5
