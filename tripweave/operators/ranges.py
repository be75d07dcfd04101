"""Counts per day or week of the rows that meet each of very many range conditions.

Rows are dealt to tasks in order of the first column, and a range goes only to the tasks
whose rows it may reach. There the rows that meet a range are the common bits of one
bitmap for each column, which hold all days at once. So no pair of a row and a range is
ever made into a row of its own.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows, days and ranges of a task on average, and most parts that the first column is cut into.
TASK_ROWS = 240_000
TASK_DAYS = 400
TASK_RANGES = 100_000
PARTS = 1_000
# Rows looked at together, and how many of them in order get a bitmap of their own.
BLOCK_ROWS = 60_000
STEP = 128
# Ranges looked at together.
BATCH = 64
NO_DAY = -(1 << 40)

# Numbers, and which of them are null.
Numbers = tuple[np.ndarray, np.ndarray]
# Makes a table of ids, days and the counts of each id (row) and day (column).
Result = Callable[[np.ndarray, np.ndarray, np.ndarray], pa.Table]


def daily_counts_in_ranges(rows: DataFrame, ranges: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``id``, ``date`` and ``rows``: how many rows of each day meet each range, if any do.

    ``rows`` has ``date``, ``region`` and the numeric ``columns``; it is read twice.
    ``ranges``, read twice, has a long ``id``, a ``region`` to equal, and for each column the bounds
    ``<column>_lo`` and ``<column>_hi``, which belong to the range. What is null does not
    restrict; a null value meets no bound.
    """
    found = _found(rows, ranges, columns, _by_day, "id long, date date, rows long")
    return found.groupBy("id", "date").agg(F.sum("rows").alias("rows"))


def weekly_counts_in_ranges(rows: DataFrame, ranges: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``id``, ``start_of_week``, ``rows`` and ``days``: how many rows of each Sunday-based week
    meet each range, if any do, and on how many days. Rows without a date are one more week, null.

    Arguments as for ``daily_counts_in_ranges``. A task returns a week as one row with a bit
    for each day, so that far fewer rows are brought together.
    """
    found = _found(rows, ranges, columns, _by_week, "id long, start_of_week date, rows long, days int")
    days = F.bit_count(F.bit_or("days")).alias("days")
    return found.groupBy("id", "start_of_week").agg(F.sum("rows").alias("rows"), days)


def _found(rows: DataFrame, ranges: DataFrame, columns: Sequence[str], result: Result, schema: str) -> DataFrame:
    """What each task found, as ``result`` makes it from ids, days and their counts."""
    # One value in 16 is enough for the cuts: they only decide which task counts a row.
    some = F.when(F.pmod(F.hash("date", *columns), F.lit(16)) == 0, F.col(columns[0]).cast("double"))
    shares = F.array(*[F.lit(k / PARTS) for k in range(1, PARTS)])
    n, n_days, cuts = rows.agg(F.count(F.lit(1)), F.approx_count_distinct("date"), F.percentile_approx(some, shares)).first()
    parts = min(-(-n // TASK_ROWS) or 1, PARTS)
    by_day = max(-(-n_days // TASK_DAYS), -(-n // (TASK_ROWS * PARTS)), 1)
    parts = -(-parts // by_day)
    cuts = np.sort(np.array([cuts[k * PARTS // parts - 1] for k in range(1, parts)] if cuts else [], float))
    turns = -(-ranges.count() // TASK_RANGES) or 1
    numbers = [F.col(c).cast("double").alias(c) for c in columns]
    bounds = [F.col(f"{c}_{end}").cast("double").alias(f"{c}_{end}") for c in columns for end in ("lo", "hi")]
    # What equals a cut, or is null, belongs to several parts and is spread over them.
    first, last = F.col("first"), F.col("last")
    part = first + F.pmod(F.xxhash64("date", *columns), last - first + 1)
    # An int, as for the ranges: equal numbers of another type are sent to other tasks.
    task = (part * by_day + F.pmod(F.hash("date"), F.lit(by_day))).cast("int")
    dealt = _placed(rows, cuts, columns[0]).withColumn("task", task).select("task", "date", "region", *numbers)
    dealt = dealt.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(turns - 1))) if turns > 1 else F.lit(0))
    first, last = _reach(cuts, f"{columns[0]}_lo", f"{columns[0]}_hi")
    tasks = F.sequence(first * by_day, last * by_day + by_day - 1).cast("array<int>")
    asked = ranges.withColumn("task", F.explode(tasks)).select("id", "region", *bounds, "task", F.pmod(F.hash("id"), F.lit(turns)).alias("turn"))

    def count(rows: pa.Table, asked: pa.Table) -> pa.Table:
        return result(*_count(rows, asked, columns))

    both = dealt.groupBy("task", "turn").cogroup(asked.groupBy("task", "turn"))
    return both.applyInArrow(count, schema)


def _reach(cuts: np.ndarray, low: str, high: str) -> tuple[Column, Column]:
    """The first and the last part that may hold values between the two bounds."""

    ordered = F.array(*[F.lit(float(c)) for c in cuts]).cast("array<double>")
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(cuts).bit_length() or 1))])

    def place(name: str, before: Callable[[Column, Column], Column], default: int) -> Column:
        """The number of cuts before a value, by binary search."""
        value = F.col(name).cast("double")
        found = F.aggregate(steps, F.lit(0), lambda at, step: F.when(before(F.get(ordered, at + step - 1), value), at + step).otherwise(at))
        return F.when(value.isNull(), default).otherwise(found)

    return place(low, operator.lt, 0), place(high, operator.le, len(cuts))


def _placed(rows: DataFrame, cuts: np.ndarray, name: str) -> DataFrame:
    """The rows with ``first`` and ``last``, the parts that a value belongs to, as by ``_reach``.

    Each step of the search is a column of its own: Spark compiles these, but not a loop
    over an array, which takes longer for very many rows.
    """
    ordered = F.array(*[F.lit(float(c)) for c in cuts]).cast("array<double>")
    value = F.col(name).cast("double")
    for to, before, default in (("first", operator.lt, 0), ("last", operator.le, len(cuts))):
        at, rows = F.col(to), rows.withColumn(to, F.lit(0))
        for k in reversed(range(len(cuts).bit_length())):
            step = F.when(before(F.get(ordered, at + ((1 << k) - 1)), value), at + (1 << k)).otherwise(at)
            rows = rows.withColumn(to, step)
        rows = rows.withColumn(to, F.when(value.isNull(), default).otherwise(at))
    return rows


def _count(rows: pa.Table, asked: pa.Table, columns: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids of the ranges, the days, and the rows of each day (column) that meet each range (row)."""
    regions = pc.unique(rows.column("region")).drop_null()
    region = pc.index_in(rows.column("region"), regions, skip_nulls=True).cast(pa.float64())
    wanted = pc.fill_null(pc.index_in(asked.column("region"), regions, skip_nulls=True), -1)
    wanted = pc.if_else(pc.is_valid(asked.column("region")), wanted, None).cast(pa.float64())
    values = [region, *[rows.column(c) for c in columns]]
    bounds = [(wanted, wanted), *[(asked.column(f"{c}_lo"), asked.column(f"{c}_hi")) for c in columns]]
    values, bounds = [_numbers(v) for v in values], [(_numbers(low), _numbers(high)) for low, high in bounds]

    ids, day = asked.column("id").to_numpy(), rows.column("date").cast(pa.int32()).cast(pa.int64()).fill_null(NO_DAY).to_numpy()
    days, day = np.unique(day, return_inverse=True)
    counts = np.zeros((len(ids), len(days)), np.int32)
    order = np.argsort(values[1][0], kind="stable")
    for at in range(0, len(order), BLOCK_ROWS):
        part = order[at : at + BLOCK_ROWS]
        _add_counts(counts, [(v[part], null[part]) for v, null in values], bounds, day[part])
    return ids, days, counts


def _by_day(ids: np.ndarray, days: np.ndarray, counts: np.ndarray) -> pa.Table:
    which, on = np.nonzero(counts)
    return pa.table({"id": pa.array(ids[which], pa.int64()), "date": _dates(days[on]), "rows": pa.array(counts[which, on], pa.int64())})


def _by_week(ids: np.ndarray, days: np.ndarray, counts: np.ndarray) -> pa.Table:
    some = counts.any(axis=1)
    ids, counts = ids[some], counts[some]
    # Day 0 was a Thursday.
    weekday = (days + 4) % 7
    weeks, starts = np.unique(np.where(days == NO_DAY, NO_DAY, days - weekday), return_index=True)
    marks = (counts > 0).view(np.uint8) << weekday.astype(np.uint8)
    rows = np.add.reduceat(counts, starts, axis=1, dtype=np.int64)
    marks = np.bitwise_or.reduceat(marks, starts, axis=1)
    which, on = np.nonzero(rows)
    found = {"id": pa.array(ids[which], pa.int64()), "start_of_week": _dates(weeks[on])}
    return pa.table(found | {"rows": pa.array(rows[which, on]), "days": pa.array(marks[which, on], pa.int32())})


def _dates(days: np.ndarray) -> pa.Array:
    return pa.array(days, mask=days == NO_DAY).cast(pa.int32()).cast(pa.date32())


def _numbers(column: pa.Array | pa.ChunkedArray) -> Numbers:
    null = pc.is_null(column)
    column = pc.fill_null(column, 0.0)
    if isinstance(column, pa.Array):
        return column.to_numpy(zero_copy_only=False), null.to_numpy(zero_copy_only=False)
    return column.to_numpy(), null.to_numpy()


def _add_counts(counts: np.ndarray, values: list[Numbers], bounds: list[tuple[Numbers, Numbers]], day: np.ndarray) -> None:
    """Add to ``counts`` the rows of each day (column) that meet each range (row).

    NaN is the largest number.
    """
    n = len(day)
    # Each day begins at a multiple of 64 places, so its rows are whole words of a bitmap.
    days, rows = np.unique(day, return_counts=True)
    words = -(-rows // 64)
    starts = np.cumsum(words) - words
    place = np.empty(n, np.int64)
    place[np.argsort(day, kind="stable")] = np.arange(n) + np.repeat(64 * starts - (np.cumsum(rows) - rows), rows)

    columns, some = [], np.ones(len(counts), bool)
    for (value, null), ((lo, no_lo), (hi, no_hi)) in zip(values, bounds, strict=True):
        known = np.flatnonzero(~null)
        known = known[np.argsort(value[known])]
        order, nulls = np.concatenate([np.flatnonzero(null), known]), n - len(known)
        known = value[known]
        begin = np.where(no_lo, np.where(no_hi, 0, nulls), nulls + np.searchsorted(known, lo, "left"))
        end = np.where(no_hi, n, nulls + np.searchsorted(known, hi, "right"))
        some &= begin < end
        columns.append((_Ordered(place[order], int(words.sum())), begin, end))
    some = np.flatnonzero(some)
    for at in range(0, len(some), BATCH):
        batch = some[at : at + BATCH]
        met = None
        for ordered, begin, end in columns:
            if met is None or (end[batch] - begin[batch] < n).any():
                found = ordered.between(begin[batch], end[batch])
                met = found if met is None else np.bitwise_and(met, found, out=met)
        counts[np.ix_(batch, days)] += np.add.reduceat(np.bitwise_count(met), starts, axis=1, dtype=np.int32)


class _Ordered:
    """Bitmaps of the rows up to every ``STEP``-th one in the order of a column."""

    def __init__(self, place: np.ndarray, words: int):
        self.word, self.bit = place >> 6, np.uint64(1) << (place & 63).astype(np.uint64)
        self.upto = np.zeros((-(-len(place) // STEP) + 1, words), np.uint64)
        own = np.arange(len(place)) // STEP + 1
        np.bitwise_or.at(self.upto.reshape(-1), own * words + self.word, self.bit)
        np.bitwise_or.accumulate(self.upto, axis=0, out=self.upto)

    def between(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """For each pair of positions, the bitmap of the rows from the first to before the second."""
        first, last = begin // STEP, -(-end // STEP)
        found = self.upto[last]
        found ^= self.upto[first]
        # Whole steps hold rows before the first position and after the last.
        low = np.concatenate([first * STEP, end])
        extra = np.concatenate([begin, np.minimum(last * STEP, len(self.word))]) - low
        row = np.repeat(np.tile(np.arange(len(begin)), 2), extra)
        order = np.arange(len(row)) + np.repeat(low - (np.cumsum(extra) - extra), extra)
        np.bitwise_xor.at(found.reshape(-1), row * found.shape[1] + self.word[order], self.bit[order])
        return found
