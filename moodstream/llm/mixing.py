"""Interleave sources at target weights using proportionate fairness (Baruah, Cohen, Plaxton and Varvel, 1996).

Each source is shuffled and split into blocks with a fixed character count. The mix is a sequence of slots holding
one block each. Block j of a source with weight w is released at slot floor(j / w) and due before ceil((j + 1) / w).
Each slot takes the released block with the earliest deadline. This meets all deadlines, so after any number of
slots every source is less than one block away from its target share.

Weights are integers, so the schedule repeats with a period equal to their sum. One period is precomputed, and
each block's slot is derived from it arithmetically, in parallel.

Sources of equal weight are grouped into a lane, which is scheduled at their combined weight and assigns its slots
to them round-robin. A lane block's scheduling window lies within that of the corresponding source block, so the
bound still holds, and the period has one row per lane regardless of the number of sources.

An exhausted source leaves its slots empty, and they are skipped. This redistributes its weight proportionally to
the remaining sources, so exhausting one source does not end the mix.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodstream.functions.sizing import broadcast_if, can_broadcast
from moodstream.llm.arrays import sizes_to_offsets
from moodstream.llm.corpus import prepare_lookup, sanitize_text
from moodstream.operators.ordered import OrderedBlocks
from moodstream.sources.scratch import checkpoint_df

BLOCK_CHARS = 8_192
MAX_PERIOD = 2**18

_WEIGHT_RESOLUTION = 10_000
# Sizes fit in 63 bits, so there are fewer than 8,192 lanes. Square roots of sizes within a lane differ by under 0.3%.
_LANES_PER_DOUBLING = 128


def pfair_period(weights: Sequence[int]) -> list[list[int]]:
    """Return the slots assigned to each source in one period. Deadline ties go to the lowest source index."""
    period = sum(weights)
    slots: list[list[int]] = [[] for _ in weights]
    unreleased = [(0, source) for source in range(len(weights))]
    ready = []
    for slot in range(period):
        while unreleased and unreleased[0][0] <= slot:
            _, source = heapq.heappop(unreleased)
            heapq.heappush(
                ready,
                (-(-(len(slots[source]) + 1) * period // weights[source]), source),
            )
        _, source = heapq.heappop(ready)
        slots[source].append(slot)
        heapq.heappush(
            unreleased, (len(slots[source]) * period // weights[source], source)
        )
    return slots


def schedule_sources(
    docs: DataFrame,
    weights: Mapping[str, int] | None = None,
    block_chars: int = BLOCK_CHARS,
    *,
    share: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's position in the mix from its `doc_id`, `source` and `text`.

    - `doc_id`, `source`, and `size`: the character count, plus one for the end-of-text marker
    - `weight`: the source's target share. If `weights` is omitted, it is proportional to the square root of source size
    - `block`, `release`, `deadline`, `slot`: the source block in which the document starts, and that block's schedule
    - `position`: a unique sort key that gives the mix order
    - `in_mix`: whether the document starts within the first `share` of the text from all weighted sources

    By default the mix includes all of that text, so the weights only affect ordering, and the tail comes from the
    sources that are exhausted last. A smaller `share` downsamples those sources.

    Documents are never split, so a long one spans several blocks and is assigned to the first. A null text or source
    is treated as empty. Sources without a positive weight get no slots, and weights without documents are ignored.
    Rows with the same ID and source are treated as one document with their sizes summed. Rows with a null ID are
    dropped. Any number of sources is supported, and empty input produces empty output.
    """
    if not 0 < share <= 1:
        raise ValueError("share must be above 0 and at most 1")
    by_doc = docs.filter(F.col("doc_id").isNotNull()).groupBy("doc_id", _source())
    doc_sizes = by_doc.agg(F.sum(F.length(sanitize_text()) + 1).alias("size"))
    # Compute one running sum across all sources in evenly sized ranges, so a large source is spread over many tasks.
    with_sort_key = doc_sizes.withColumn("draw", F.xxhash64("doc_id", F.lit(seed)))
    doc_offsets = OrderedBlocks.of_rows(
        with_sort_key, "source", "draw", "doc_id"
    ).with_sum_before(before=F.col("size"))
    source_totals = doc_offsets.groupBy("source").agg(
        F.min("before").alias("source_start"), F.sum("size").alias("total")
    )
    sources, slots = _build_slot_schedule(_assign_lanes(source_totals, weights))

    doc_blocks = (
        doc_offsets.join(
            broadcast_if(can_broadcast(sources), sources), "source", "left"
        )
        .withColumn("offset", F.col("before") - F.col("source_start"))
        .withColumn("block", F.expr(f"offset DIV {block_chars}"))
        .withColumn("lane_block", F.col("block") * F.col("seats") + F.col("seat"))
        .withColumn(
            "in_period", F.col("first_in_period") + F.col("lane_block") % F.col("parts")
        )
        .join(F.broadcast(slots), "in_period", "left")
        .withColumn("slot", F.expr("lane_block DIV parts * period + slot"))
    )
    schedule = doc_blocks.select(
        "doc_id",
        "source",
        "size",
        F.zeroifnull(F.expr("parts / (seats * period)")).alias("weight"),
        "block",
        F.expr("block * seats * period DIV parts").alias("release"),
        F.expr("((block + 1) * seats * period + parts - 1) DIV parts").alias(
            "deadline"
        ),
        "slot",
        (F.col("slot") * block_chars + F.col("offset") % block_chars).alias("position"),
    )
    return schedule.withColumn("in_mix", _starts_within_share(schedule, share))


def apply_schedule(docs: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return the rows included in the mix, sorted by scheduled position, with all columns preserved."""
    positions = prepare_lookup(
        schedule.filter("in_mix").select("doc_id", "source", "position")
    )
    keyed_docs = docs.select("doc_id", _source(), F.struct("*").alias("row"))
    return (
        keyed_docs.join(positions, ["doc_id", "source"])
        .orderBy("position")
        .select("row.*")
    )


def _source() -> Column:
    return sanitize_text("source").alias("source")


def _assign_lanes(
    source_totals: DataFrame, weights: Mapping[str, int] | None
) -> DataFrame:
    """Return the sources to schedule, each with its `lane` and unnormalized weight (`claim`)."""
    if weights is None:
        return source_totals.withColumns(
            {
                "lane": F.floor(F.log2("total") * _LANES_PER_DOUBLING),
                "claim": F.sqrt("total"),
            }
        )
    weight_table = pa.table(
        [list(weights), list(weights.values())],
        pa.schema({"source": pa.string(), "claim": pa.int64()}),
    )
    positive_weights = source_totals.sparkSession.createDataFrame(weight_table).filter(
        F.col("claim") > 0
    )
    return source_totals.join(positive_weights, "source").withColumn(
        "lane", F.col("claim")
    )


def _build_slot_schedule(sources: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the source and slot lookup tables for one period.

    Each source gets its index within its lane (`seat`), the lane's source count (`seats`) and the lane's slot count
    (`parts`) per `period`. The slot table has one row per block in a period, so at most `MAX_PERIOD` rows.
    """

    def create_bigint_df(**columns: Sequence[int]) -> DataFrame:
        return sources.sparkSession.createDataFrame(
            pa.table(columns, pa.schema(dict.fromkeys(columns, pa.int64())))
        )

    by_lane = OrderedBlocks.of_rows(sources, "lane", "source")
    lane_totals = by_lane.rows.groupBy("lane").agg(
        F.count("*").alias("seats"), F.sum("claim").alias("claim")
    )
    lanes, source_counts, lane_weights = (
        lane_totals.toArrow().sort_by("lane").to_pydict().values()
    )
    slot_counts = _to_integer_weights(lane_weights)
    lane_lookup = create_bigint_df(
        lane=lanes,
        seats=source_counts,
        parts=slot_counts,
        first_seat=sizes_to_offsets(source_counts)[:-1],
        first_in_period=sizes_to_offsets(slot_counts)[:-1],
    )
    indexed_sources = by_lane.with_sum_before(seat=F.lit(1)).join(lane_lookup, "lane")
    source_lookup = indexed_sources.withColumns(
        {"seat": F.col("seat") - F.col("first_seat"), "period": F.lit(sum(slot_counts))}
    )
    slots = [slot for lane_slots in pfair_period(slot_counts) for slot in lane_slots]
    return checkpoint_df(source_lookup), create_bigint_df(
        in_period=range(len(slots)), slot=slots
    )


def _to_integer_weights(weights: list[int] | list[float]) -> list[int]:
    """Reduce weights to integers in lowest terms. Integer ratios are exact; floats are quantized to `_WEIGHT_RESOLUTION`."""
    total = sum(weights)
    if isinstance(total, float):
        weights = [
            max(1, round(_WEIGHT_RESOLUTION * weight / total)) for weight in weights
        ]
    divisor = math.gcd(*weights)
    if sum(weights) > MAX_PERIOD * divisor:
        raise ValueError(
            f"the weights, in lowest terms, must add up to at most {MAX_PERIOD}"
        )
    return [weight // divisor for weight in weights]


def _starts_within_share(schedule: DataFrame, share: float) -> Column:
    """Return a predicate for scheduled documents that start within the first `share` of all scheduled text."""
    is_scheduled = F.col("position").isNotNull()
    if share == 1:
        return is_scheduled
    doc_sizes = schedule.filter(is_scheduled).select("position", "size")
    doc_offsets = OrderedBlocks.of_rows(doc_sizes, "position").with_sum_before(
        before=F.col("size")
    )
    total_size = doc_offsets.agg(F.sum("size")).first()[0]
    cutoff_position = (
        doc_offsets.filter(F.col("before") / F.lit(total_size) < share)
        .agg(F.max("position"))
        .first()[0]
    )
    return is_scheduled & (F.col("position") <= F.lit(cutoff_position))
