"""Compression of vectors to one byte per part, by codebooks fitted to all of them (product quantisation).

Vectors are cut into parts, and each part is replaced by the number of the nearest entry in the codebook of
its position.  The codebooks are fitted by k-means over every vector.  From the second round on, most
distances needn't be measured: each part keeps the entries that were closest to it, in order, with a lower
bound of the distance to each, and one outer bound for all other entries.  When entries move, the bounds give
way by as much.  Only a part whose current entry isn't nearer than these bounds is measured again, in whole
numbers, and only against as many entries as the bounds leave open.  How many closest entries are kept adapts
to how many were needed (adaptive distance bounds after Drake and Hamerly).
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from basketlens.llm.vectors import matrix, whole_numbers, with_finite_vector
from basketlens.session import work_path

#: Closest entries kept for each part at first, and the fewest that are kept later.
MOST_KEPT, FEWEST_KEPT = 16, 2
#: Vectors whose distances are held in memory at a time.
AT_ONCE = 8192
#: Bounds are stored in two bytes, rounded down.
BOUND = np.float16


@dataclass(frozen=True)
class Codebooks:
    """Whole-number entries per part (entries x components) and the factor that made the numbers whole."""

    parts: tuple[np.ndarray, ...]
    scale: int

    def approximate(self, codes: np.ndarray) -> np.ndarray:
        """Vectors that ``codes`` (vectors x parts) stand for, as the middle of each whole number's range."""
        found = [entries[codes[:, p]] for p, entries in enumerate(self.parts)]
        return (np.concatenate(found, axis=1) + 0.5) / self.scale

    def numbers(self) -> list[int]:
        """All components by part, entry and place."""
        return [int(x) for entries in self.parts for x in entries.ravel()]


def _edges(width: int, parts: int) -> list[tuple[int, int]]:
    cuts = [width * p // parts for p in range(parts + 1)]
    return list(zip(cuts, cuts[1:]))


def _squares(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances: whole numbers below 2**53 are exact in doubles, in any order of adding."""
    return (x * x).sum(1)[:, None] - 2 * (x @ entries.T) + (entries * entries).sum(1)


def _rounded_down(x: np.ndarray) -> np.ndarray:
    """``x`` as stored bounds, none above the true value."""
    stored = np.minimum(x, np.finfo(BOUND).max).astype(BOUND)
    return np.where(stored > x, np.nextafter(stored, BOUND(-np.inf)), stored)


def _measured(x: np.ndarray, entries: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``keep`` closest entries in order, bounds for them and for the rest, and the nearest one's squared distance."""
    squares = _squares(x, entries)
    order = np.argsort(squares, axis=1, kind="stable")[:, : keep + 1]
    sorted_squares = np.take_along_axis(squares, order, 1)
    bounds = np.full((len(x), keep + 1), np.inf)
    bounds[:, : order.shape[1]] = np.sqrt(sorted_squares)
    return order[:, :keep], bounds, sorted_squares[:, 0]


def _nearest_again(x: np.ndarray, entries: np.ndarray, moved: np.ndarray, near: np.ndarray, bounds: np.ndarray):
    """As ``_measured``, from what was known before the entries moved; also how many entries each part needed.

    ``near`` lists the closest entries before, the assigned one first; the last column of ``bounds`` is the outer bound.
    """
    keep = near.shape[1]
    bounds = bounds - np.c_[moved[near], np.full(len(x), moved.max())]
    current = ((x - entries[near[:, 0]]) ** 2).sum(1)
    bounds[:, 0] = np.sqrt(current)
    # ordered bounds: no entry from this place on, nor any outside the list, is nearer than this
    from_here = np.minimum.accumulate(bounds[:, ::-1], axis=1)[:, ::-1]
    open_places = (from_here[:, 1:] <= np.sqrt(current)[:, None] * (1 + 1e-9)).sum(1)  # 0: certain; keep: all entries are open
    best = current.copy()
    some = np.flatnonzero((open_places > 0) & (open_places < keep))
    if len(some):
        squares = np.full((len(some), keep), np.inf)
        squares[:, 0] = current[some]
        for place in range(1, int(open_places[some].max()) + 1):
            at = np.flatnonzero(open_places[some] >= place)
            rows = some[at]
            squares[at, place] = ((x[rows] - entries[near[rows, place]]) ** 2).sum(1)
        measured = np.isfinite(squares)
        bounds[some, :keep] = np.where(measured, np.sqrt(np.where(measured, squares, 0)), bounds[some, :keep])
        # nearest first, ties to the lower entry; the rest by their bounds
        order = np.lexsort((near[some], np.where(measured, squares, bounds[some, :keep]), ~measured))
        near[some] = np.take_along_axis(near[some], order, 1)
        bounds[some, :keep] = np.take_along_axis(bounds[some, :keep], order, 1)
        best[some] = squares.min(1)
    every = np.flatnonzero(open_places == keep)
    if len(every):
        near[every], bounds[every], best[every] = _measured(x[every], entries, keep)
    return near, bounds, best, open_places + 1


def _assign(books: Codebooks, moved: list[np.ndarray] | None, kept_before: int, keep: int, width: int) -> Callable:
    """Task that gives each vector its codes, errors and bounds; ``moved`` is how far each entry went since the last time."""

    def known(column: pa.Array, n: int, parts: int) -> np.ndarray:
        size = parts * (kept_before + 2 * (kept_before + 1))
        return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(n, parts, size // parts)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, AT_ONCE):
                batch = whole.slice(start, AT_ONCE)
                n, parts = batch.num_rows, len(books.parts)
                x = matrix(batch.column("vector"), width)
                before = known(batch.column("near"), n, parts) if moved is not None else None
                codes = np.zeros((n, parts), np.uint8)
                errors, needed = np.zeros(n), np.zeros(n, np.int64)
                stored = []
                for p, (low, high) in enumerate(_edges(width, parts)):
                    entries = books.parts[p].astype(np.float64)
                    if before is None:
                        near, bounds, best = _measured(x[:, low:high], entries, keep)
                    else:
                        near = before[:, p, :kept_before].astype(np.int64)
                        bounds = np.ascontiguousarray(before[:, p, kept_before:]).view(BOUND).astype(np.float64)
                        near, bounds, best, places = _nearest_again(x[:, low:high], entries, moved[p], near, bounds)
                        needed = np.maximum(needed, places)
                    codes[:, p] = near[:, 0]
                    errors += best
                    bounds = np.c_[bounds[:, :keep], bounds[:, keep:].min(1)]  # what leaves the list falls under the outer bound
                    stored += [near[:, :keep].astype(np.uint8), _rounded_down(bounds).view(np.uint8)]
                near = np.concatenate(stored, axis=1)
                columns = [
                    batch.column("row"), batch.column("vector"), _binary(codes), pa.array(errors.astype(np.int64)),
                    _binary(near), pa.array(needed.astype(np.int32)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["row", "vector", "code", "error", "near", "needed"])

    return run


def _binary(rows: np.ndarray) -> pa.Array:
    """Each row's bytes as one value."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def _sums(parts: int, size: int, width: int) -> Callable:
    """Task that adds up the vectors behind each entry, as rows of part, entry, place and value.

    Place -1 holds how many vectors there are; part -1 holds how many vectors needed so many entries.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = _edges(width, parts)
        totals = [np.zeros((size, high - low + 1), np.int64) for low, high in edges]
        depths = np.zeros(MOST_KEPT + 2, np.int64)
        for batch in batches:
            x = matrix(batch.column("vector"), width).astype(np.int64)
            codes = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(-1, parts)
            depths += np.bincount(batch.column("needed").to_numpy(), minlength=len(depths))
            for p, (low, high) in enumerate(edges):
                np.add.at(totals[p], codes[:, p], np.c_[np.ones(len(x), np.int64), x[:, low:high]])
        for p, values in [(-1, depths[:, None]), *enumerate(totals)]:
            entry, place = np.nonzero(np.broadcast_to(values[:, :1] > 0, values.shape))
            columns = [np.full(len(entry), p), entry, place - 1, values[entry, place]]
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["part", "entry", "place", "value"])

    return run


def _updated(books: Codebooks, state: DataFrame, width: int) -> tuple[Codebooks, np.ndarray]:
    """Codebooks whose entries are the means of their parts, rounded down, and how many vectors needed how many entries."""
    size = max(len(e) for e in books.parts)
    partial = state.select("vector", "code", "needed").mapInArrow(_sums(len(books.parts), size, width), "part long, entry long, place long, value long")
    found = partial.groupBy("part", "entry", "place").agg(F.sum("value").alias("value")).toPandas()
    new, depths = [], np.zeros(MOST_KEPT + 2, np.int64)
    for p, old in enumerate(books.parts):
        of_part = found[found["part"] == p]
        values = np.zeros((len(old), old.shape[1] + 1), np.int64)
        values[of_part["entry"], of_part["place"] + 1] = of_part["value"]
        used = values[:, 0] > 0
        new.append(np.where(used[:, None], values[:, 1:] // np.maximum(values[:, :1], 1), old))
    counted = found[found["part"] == -1]
    depths[counted["entry"]] = counted["value"]
    return Codebooks(tuple(new), books.scale), depths


def compress(
    rows: DataFrame, vector: str = "embedding", order: str = "vec_id", parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024
) -> tuple[DataFrame, Codebooks]:
    """Codes of all vectors, and the codebooks that they refer to.

    Returns one row per vector: ``row`` with the given columns but the vector, ``code`` with one byte per
    part, and ``error``, the squared distance from the codes' entries in units of 1 / scale.  Components
    are rounded down to multiples of 1 / scale; beyond 2,097,151 multiples they count as that many.

    The codebooks start as the parts of the vectors that come first by ``order`` (of equal ones, the smaller
    vector), and equal distances go to the lower entry.  Rows without a vector, or with a null or non-finite
    component, are left out.  Vectors shorter than the longest count as if filled with zeros.  With fewer
    vectors than ``entries`` the codebooks are as short; without any, they are empty.

    Each round reads the vectors once and sends the driver one sum per entry.  What is known of each part is
    kept on disk from one round to the next, and computed again from the table where an executor is lost.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code of one byte needs 1 to 256 entries")
    spark = rows.sparkSession
    others = [F.col(f"`{c}`") for c in rows.columns if c != vector]
    whole = with_finite_vector(rows, vector).select(F.struct(*others).alias("row"), whole_numbers(vector, scale).alias("vector"))
    width = whole.agg(F.max(F.size("vector"))).first()[0] or 0
    first = whole.orderBy(F.col(f"row.`{order}`"), "vector").limit(entries).select("vector").toArrow()
    start = matrix(first.column("vector"), width).astype(np.int64)
    books = Codebooks(tuple(start[:, a:b] for a, b in _edges(width, parts)), scale)

    schema = StructType([*whole.schema.fields, StructField("code", BinaryType()), StructField("error", LongType()), StructField("near", BinaryType()), StructField("needed", IntegerType())])
    path = work_path(spark, "vector_codes")
    if not len(start):
        return spark.createDataFrame([], schema).select("row", "code", "error"), books
    state, moved, before = whole, None, 0
    keep = min(MOST_KEPT, len(start))
    held: list[DataFrame] = []
    for _ in range(rounds):
        state = state.mapInArrow(_assign(books, moved, before, keep, width), schema).persist(StorageLevel.DISK_ONLY)
        held.append(state)
        new, depths = _updated(books, state, width)
        if len(held) > 1:
            held.pop(0).unpersist()
        moved = [np.sqrt(((a - b) ** 2).sum(1)) * (1 + 1e-9) for a, b in zip(new.parts, books.parts)]
        books, before = new, keep
        if depths[1:].any():  # as many as 95 per cent of the vectors needed
            enough = int(np.searchsorted(np.cumsum(depths[1:]), 0.95 * depths[1:].sum())) + 1
            keep = max(min(FEWEST_KEPT, keep), min(keep, enough))
    state.mapInArrow(_assign(books, moved, before, keep, width), schema).select("row", "code", "error").write.parquet(path)
    for table in held:
        table.unpersist()
    return spark.read.parquet(path), books


def digest_text(books: Codebooks) -> str:
    """All components of the codebooks in decimal, joined by commas."""
    return json.dumps(books.numbers(), separators=(",", ":"))[1:-1]
