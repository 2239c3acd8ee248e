import random

from pyspark.sql import functions as F

from moodstream.operators.ordered import (
    SLOTS_PER_BLOCK,
    OrderedBlocks,
    with_trailing_sums,
)
from tests.building import make_df
from tests.comparing import collect_sorted_rows


def make_block_boundary_values():
    rng = random.Random(2)
    slots = {
        block * SLOTS_PER_BLOCK + rng.randint(-8, 8)
        for block in (-2, 0, 1, 2, 500)
        for _ in range(10)
    }
    return {slot: rng.randint(-5, 5) for slot in slots}


def test_trailing_sums_span_block_boundaries(spark):
    series = make_block_boundary_values()
    result_df = with_trailing_sums(
        make_df(spark, "slot BIGINT, n BIGINT", series.items()), 5, 2, "prior", ["n"]
    )
    expected = [
        (slot, n, sum(series.get(slot - lag, 0) for lag in range(2, 6)))
        for slot, n in series.items()
    ]
    assert sorted(collect_sorted_rows(result_df)) == sorted(expected)


def test_running_sums_accumulate_across_blocks(spark):
    series = make_block_boundary_values()
    result_df = OrderedBlocks.of_series(
        make_df(spark, "slot BIGINT, n BIGINT", series.items())
    ).with_sum_before(total=F.col("n"))
    expected = {
        slot: sum(n for other_slot, n in series.items() if other_slot < slot)
        for slot in series
    }
    assert dict(collect_sorted_rows(result_df.select("slot", "total"))) == expected


def test_running_max_splits_skewed_timestamps_across_blocks(spark):
    rng = random.Random(4)
    rows = [
        (max(row_id - 380, 0), row_id, rng.choice([None, rng.randrange(row_id + 1)]))
        for row_id in range(400)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    blocks = OrderedBlocks.of_rows(
        make_df(session, "time INT, id INT, value INT", rng.sample(rows, 400)),
        "time",
        "id",
    )
    assert (
        max(
            size
            for _, size in collect_sorted_rows(blocks.rows.groupBy("block").count())
        )
        < 100
    )
    expected = {
        n: max((value for _, _, value in rows[:n] if value is not None), default=None)
        for n in range(400)
    }
    assert (
        dict(
            collect_sorted_rows(
                blocks.with_max_before(most=F.col("value")).select("id", "most")
            )
        )
        == expected
    )
