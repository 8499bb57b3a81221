"""Running totals and list positions over tables that no single task could hold."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invoicemart.llm.storage import stage

LINKS_TOGETHER = 50_000  # of a shortened list, followed in one task


def running_totals(
    rows: DataFrame, order: Sequence[str], totals: Sequence[str], within: Sequence[str] = (), combine: np.ufunc = np.add
) -> DataFrame:
    """``rows`` with each bigint column of ``totals`` replaced by its running total in ``order``.

    Totals begin anew with each combination of ``within`` (bigint, not NULL). ``combine`` is
    ``np.add`` or ``np.bitwise_xor``. The rows are cut into ranges of the order, also inside one
    large group. Each range is added up by itself, and then what came before it is added,
    which takes one row for each range. Columns named range, row and opening are not allowed.
    """
    undo = np.subtract if combine is np.add else np.bitwise_xor

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, row, before = TaskContext.get().partitionId(), 0, None
        carried, opening = [np.int64(0)] * len(totals), True
        for batch in batches:
            size = batch.num_rows
            if size == 0:
                continue
            keys = np.zeros((size, len(within)), np.int64)
            for i, name in enumerate(within):
                keys[:, i] = batch.column(name).to_numpy()
            begins = (keys != np.concatenate([keys[:1] if before is None else before, keys[:-1]])).any(axis=1)
            group, first = np.cumsum(begins), np.flatnonzero(begins)
            columns = {name: batch.column(name) for name in batch.schema.names}
            for i, name in enumerate(totals):
                values = batch.column(name).to_numpy()
                run = combine.accumulate(values)
                earlier = np.concatenate([[undo(np.int64(0), carried[i])], undo(run[first], values[first])])
                run = undo(run, earlier[group])
                carried[i], columns[name] = run[-1], pa.array(run)
            columns["range"] = pa.array(np.full(size, part))
            columns["row"] = pa.array(np.arange(row, row + size))
            columns["opening"] = pa.array(opening & (group == 0))
            yield pa.RecordBatch.from_pydict(columns)
            row, before, opening = row + size, keys[-1:], opening and not group[-1]

    keys = [*within, *order]
    shape = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    parts = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    summed = stage(parts.mapInArrow(add_up, f"{shape}, range bigint, row bigint, opening boolean"), "running-totals")

    group, sums = F.array(*map(F.col, within)).cast("array<bigint>"), F.array(*map(F.col, totals))
    ends = summed.groupBy("range").agg(
        F.min_by(group, "row").alias("first"), F.max_by(F.struct(group.alias("group"), sums.alias("sums"), "opening"), "row").alias("last")
    )
    offsets, group, carried = [], None, [0] * len(totals)
    for part, first, last in sorted(ends.collect()):
        before = carried if first == group else [0] * len(totals)
        offsets.append((part, before))
        group = last.group
        carried = [int(combine(a, b)) for a, b in zip(last.sums, before)] if last.opening else last.sums
    known = summed.sparkSession.createDataFrame(offsets, "range bigint, offsets array<bigint>")
    joined = summed.join(F.broadcast(known), "range")  # one row for each range
    columns = {name: F.col(f"`{name}`") for name in rows.columns}
    for i, name in enumerate(totals):
        offset = F.when(F.col("opening"), F.col("offsets")[i]).otherwise(F.lit(0))
        columns[name] = columns[name] + offset if combine is np.add else columns[name].bitwiseXOR(offset)
    return joined.select(*(column.alias(name) for name, column in columns.items()))


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places of a whole short list: each link's distance from the start."""
    links = {arc: link for batch in batches for arc, *link in zip(*(column.to_pylist() for column in batch.columns))}
    arcs, places, place = [], [], 0
    arc = next(iter(links.keys() - {following for following, _ in links.values()}), None)
    while arc is not None:
        arcs.append(arc)
        places.append(place)
        arc, span = links[arc]
        place += span
    yield pa.RecordBatch.from_pydict({"arc": pa.array(arcs, pa.int64()), "place": pa.array(places, pa.int64())})


def list_places(links: DataFrame) -> DataFrame:
    """Columns arc and place: how far each member of a linked list is from its start.

    ``links`` has arc and next (bigint); next is NULL for the last member. In each round a
    random quarter of the members is taken out, each remembered by the member before it.
    When few are left they are counted through, and the others come back in reverse order.
    Total work is in proportion to the list's length.
    """
    links = stage(links.select("arc", "next", F.lit(1).cast("bigint").alias("span")), "links")
    rounds: list[DataFrame] = []
    while links.count() > LINKS_TOGETHER:

        def stays(column: str, number: int = len(rounds)):
            return F.xxhash64(column, F.lit(number)).bitwiseAND(F.lit(1)) == 0

        takes = stays("arc") & F.col("next").isNotNull() & ~stays("next")
        takers = links.where(takes).select(F.col("arc").alias("taker"), F.col("next").alias("arc"), F.col("span").alias("ahead"))
        met = links.where(~stays("arc")).join(takers, "arc", "left").select(
            F.coalesce("taker", "arc").alias("arc"),
            "next",
            (F.col("span") + F.coalesce("ahead", F.lit(0))).alias("span"),
            F.when(F.col("taker").isNotNull(), F.col("arc")).alias("taken"),
            "ahead",
        )
        rounds.append(stage(met.unionByName(links.where(stays("arc") & ~takes), allowMissingColumns=True), "links"))
        links = rounds[-1].select("arc", "next", "span")
    places = links.coalesce(1).mapInArrow(_follow, "arc bigint, place bigint")
    for earlier in reversed(rounds):
        places = stage(places, "places")
        taken = earlier.where("taken is not null").join(places, "arc")
        places = places.unionByName(taken.select(F.col("taken").alias("arc"), (F.col("place") + F.col("ahead")).alias("place")))
    return places
