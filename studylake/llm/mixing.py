"""Interleave sources so that every prefix of the output matches the target mixture.

Uses proportionate-fair (Pfair) scheduling (Baruah, Cohen, Plaxton and Varvel, 1996). Block ``j``
of a source with weight ``w`` has release time ``floor(j / w)`` and deadline ``ceil((j + 1) / w)``.
Earliest-deadline-first scheduling meets every deadline, so no source is ever a full block ahead
or behind. With integer shares the schedule repeats with a period equal to their sum, so one period
is precomputed and each document's position is derived arithmetically from its rank.
"""

import heapq
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    posexplode,
    sequence,
    xxhash64,
)

from studylake.llm.frames import pack_row, unpack_row, with_ranks

# Maximum sum of shares. Limits the number of sources and the size of the broadcast schedule.
MAX_PERIOD = 100_000

Shares = Mapping[str | None, int]


def mix_sources(
    documents: DataFrame,
    shares: Shares,
    length: int | None = None,
    block_rows: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Sample a sequence of ``length`` rows, drawing from each ``source`` according to its share.

    Adds ``position`` (contiguous, from 0), ``block`` (index of the run of ``block_rows`` rows from
    one source) and ``epoch`` (number of earlier uses of the document). The output has one row per
    use and is not sorted.

    Each source is shuffled by ``doc_id`` and ``seed`` and cycled when exhausted, so no document
    repeats until the rest of its source has been used. ``length`` defaults to the shortest sequence
    that includes every document. Null is a valid source, sources without a positive share are
    excluded, and the shares of empty sources are redistributed. Text is not inspected, and
    duplicate rows count as separate documents.
    """
    if block_rows < 1 or any(
        share < 0 or share != int(share) for share in shares.values()
    ):
        raise ValueError(
            "blocks need at least one row, and shares must be whole and not negative"
        )
    row_counts = {
        name: count
        for name, count in count_rows_by_source(documents).items()
        if shares.get(name)
    }
    schedule = build_pfair_schedule([int(shares[name]) for name in row_counts])
    period = sum(map(len, schedule))
    if length is None:
        last_positions = (
            _compute_position(n - 1, slots, period, block_rows)
            for n, slots in zip(row_counts.values(), schedule)
        )
        length = max(last_positions, default=-1) + 1

    spark = documents.sparkSession
    sources = spark.createDataFrame(
        [
            (i, name, count, len(schedule[i]))
            for i, (name, count) in enumerate(row_counts.items())
        ],
        "source_no int, name string, size long, share long",
    )
    slot_lookup = spark.createDataFrame(
        [
            (i, turn, slot)
            for i, slots in enumerate(schedule)
            for turn, slot in enumerate(slots)
        ],
        "source_no int, turn long, time long",
    )
    rows = pack_row(documents, order=xxhash64(lit(seed), col("doc_id").cast("long")))
    rows = rows.join(broadcast(sources), col("row.source").eqNullSafe(col("name")))

    # Rows per unit of share, rounded up to whole periods; excess rows are filtered out below.
    rows_per_share = -(-length // max(period * block_rows, 1)) * block_rows
    last_index = col("share") * rows_per_share - 1
    samples = (
        with_ranks(rows, "source_no", "order")
        .filter(col("rank") <= last_index)
        .select(
            "*",
            posexplode(sequence("rank", last_index, "size")).alias("epoch", "index"),
        )
        .withColumn("turn", expr(f"(index div {block_rows}) % share"))
        .join(broadcast(slot_lookup), ["source_no", "turn"])
        .withColumn(
            "block", expr(f"(index div {block_rows} div share) * {period} + time")
        )
        .withColumn("position", col("block") * block_rows + col("index") % block_rows)
        .filter(col("position") < length)
    )
    return unpack_row(
        samples, {name: col(name) for name in ("position", "block", "epoch")}
    )


def count_rows_by_source(documents: DataFrame) -> dict[str | None, int]:
    """Return row counts by source name. Raises if there are more than ``MAX_PERIOD`` sources."""
    row_counts = (
        documents.groupBy("source").count().orderBy("source").take(MAX_PERIOD + 1)
    )
    if len(row_counts) > MAX_PERIOD:
        raise ValueError(f"cannot mix more than {MAX_PERIOD} sources; group them first")
    return dict(row_counts)


def compute_temperature_shares(
    sizes: Mapping[str | None, int], exponent: float = 0.5, resolution: int = 1000
) -> Shares:
    """Return positive shares proportional to ``size ** exponent``, summing to about ``resolution``.

    An exponent of 1 preserves the corpus proportions, and 0 weights all sources equally.
    """
    total = sum(size**exponent for size in sizes.values())
    return {
        name: max(1, round(resolution * n**exponent / total))
        for name, n in sizes.items()
    }


def build_pfair_schedule(shares: Sequence[int]) -> list[list[int]]:
    """Return the time slots of each positive share in one period, breaking ties by input order."""
    divisor = math.gcd(*shares)
    shares = [share // divisor for share in shares]
    period = sum(shares)
    if period > MAX_PERIOD:
        raise ValueError(f"shares must be coarse enough to sum to at most {MAX_PERIOD}")
    schedule: list[list[int]] = [[] for _ in shares]
    release_heap = [(0, source) for source in range(len(shares))]
    deadline_heap: list[tuple[int, int]] = []
    for slot in range(period):
        while release_heap and release_heap[0][0] <= slot:
            _, source = heapq.heappop(release_heap)
            deadline = -(-(len(schedule[source]) + 1) * period // shares[source])
            heapq.heappush(deadline_heap, (deadline, source))
        _, source = heapq.heappop(deadline_heap)
        schedule[source].append(slot)
        heapq.heappush(
            release_heap, (len(schedule[source]) * period // shares[source], source)
        )
    return schedule


def _compute_position(
    index: int, slots: Sequence[int], period: int, block_rows: int
) -> int:
    block, offset = divmod(index, block_rows)
    full_periods, slot_index = divmod(block, len(slots))
    return (full_periods * period + slots[slot_index]) * block_rows + offset
