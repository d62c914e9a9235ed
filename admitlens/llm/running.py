"""Running places and sums per key that never gather a key in one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitlens.llm.tables import store


def _power(base: int, n: np.ndarray) -> np.ndarray:
    """base**n modulo 2**64."""
    out, factor, n = np.ones(len(n), np.uint64), np.uint64(base), n.copy()
    with np.errstate(over="ignore"):
        while n.any():
            out = np.where(n & 1, out * factor, out)
            factor, n = factor * factor, n >> 1
    return out


def running(rows: DataFrame, key: str, order: list[str], sums: dict[str, int]) -> DataFrame:
    """Add ``place`` (1 for a key's first row) and, for each column of ``sums``, ``<column>_to`` and ``<column>_before``.

    These are the sums of value * base**place up to the row, and up to the one
    before it, modulo 2**64; with base 1 they are plain sums, with an odd base they are hashes of
    the sequence. ``key`` and the summed columns are longs without nulls. Rows are sorted over all tasks; each task sums its
    own, and a single row per task carries on what reaches into the next.
    """
    names, spark = list(sums), rows.sparkSession

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, last, place, totals = 0, None, 0, [np.uint64(0)] * len(names)
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            keys = batch.column(key).to_numpy()
            first = np.concatenate([[True], keys[1:] != keys[:-1]])
            start = np.maximum.accumulate(np.where(first, np.arange(n), 0))
            goes_on = (start == 0) & (keys[0] == last)
            places = np.arange(n) - start + 1 + np.where(goes_on, place, 0)
            new, ends = [pa.array(places)], []
            for name, total in zip(names, totals):
                part = batch.column(name).to_numpy().view(np.uint64) * _power(sums[name], places)
                upto = np.concatenate([[np.uint64(0)], np.cumsum(part, dtype=np.uint64)])
                before = upto[:-1] - upto[start] + np.where(goes_on, total, np.uint64(0))
                new += [pa.array((before + part).view(np.int64)), pa.array(before.view(np.int64))]
                ends.append((before + part)[-1])
            last, place, totals = keys[-1], places[-1], ends
            yield pa.RecordBatch.from_arrays([*batch.columns, *new, pa.array(np.arange(row, row + n))],
                                             names=[*batch.schema.names, "place", *sum_names, "row"])
            row += n

    sum_names = [f"{name}_{side}" for name in names for side in ("to", "before")]
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    schema = f"{kept}, task int, place long, {''.join(f'`{s}` long, ' for s in sum_names)}row long"
    placed = store(rows.repartitionByRange(key, *order).sortWithinPartitions(key, *order)
                   .withColumn("task", F.spark_partition_id()).mapInArrow(within, schema), "running")

    # One row per task: what the last key of the tasks before brings along
    ends = placed.groupBy("task").agg(F.max_by(F.struct(key, "place", *(f"{s}_to" for s in names)), "row").alias("e"))
    carried, state = {}, None
    for task, end in sorted(tuple(r) for r in ends.collect()):
        carried[task] = state
        count, values = end[1], [v % (1 << 64) for v in end[2:]]
        if state and state[0] == end[0]:
            values = [(a + pow(sums[s], state[1], 1 << 64) * v) % (1 << 64) for s, a, v in zip(names, state[2], values)]
            count += state[1]
        state = (end[0], count, values)

    def carry_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {c: batch.column(c) for c in batch.schema.names if c not in ("task", "row")}
            keys, tasks = batch.column(key).to_numpy(), batch.column("task").to_numpy()
            for task in np.unique(tasks):
                if carried[task] is None:
                    continue
                value, count, totals = carried[task]
                mine = (tasks == task) & (keys == value)
                if mine.any():
                    columns["place"] = pa.array(np.asarray(columns["place"]) + np.where(mine, count, 0))
                    for name, total in zip(names, totals):
                        factor = np.uint64(pow(sums[name], count, 1 << 64))
                        for s in (f"{name}_to", f"{name}_before"):
                            old = np.asarray(columns[s]).view(np.uint64)
                            columns[s] = pa.array(np.where(mine, np.uint64(total) + factor * old, old).view(np.int64))
            yield pa.RecordBatch.from_pydict(columns)

    schema = f"{kept}, place long{''.join(f', `{s}` long' for s in sum_names)}"
    return placed.mapInArrow(carry_on, schema)
