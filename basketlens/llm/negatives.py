"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

The anchors are scored against all rows in blocks of bounded size, twice.  The first time gives each anchor
its positives.  The second time, each block passes on only the negatives that could still be among the first
for one of the positives, as keys of anchor, descending score and id.  One shuffle partitions the keys by
anchor and sorts them within the partitions.  What follows reads them in order: a positive opens a window,
and the negatives after it fill the windows that are open.  So no anchor's rows are ever held together.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from xxhash import xxh3_64_intdigest

from basketlens.llm.vectors import matrix, whole_numbers, with_finite_vector
from basketlens.session import checkpoint

#: Rows and anchors of a block, about; hashing deals them out.
ROWS, ANCHORS = 32_768, 4096
#: Scores held in memory at a time.
SCORES = 4_000_000
#: Anchor, score, kind (positives come before negatives of the same score) and id, in an order that bytes keep.
KEY = struct.Struct(">QQBQ")
_SIGN = 1 << 63


def _pack(anchor: int, score: int, negative: bool, row: int) -> bytes:
    return KEY.pack(anchor + _SIGN, _SIGN - 1 - score, negative, row + _SIGN)


def _unpack(key: bytes) -> tuple[int, int, bool, int]:
    anchor, score, negative, row = KEY.unpack(key)
    return anchor - _SIGN, _SIGN - 1 - score, bool(negative), row - _SIGN


def _scores(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Exact inner products of some anchors at a time with all rows, with the place of the first of these anchors."""
    a, b = matrix(anchors.column("vector")), matrix(rows.column("vector"))
    width = min(a.shape[1], b.shape[1])  # beyond the shorter one all products are zero
    a, b = a[:, :width], np.ascontiguousarray(b[:, :width].T)
    step = max(1, SCORES // max(1, b.shape[1]))
    for start in range(0, len(a), step):
        yield start, (a[start : start + step] @ b).astype(np.int64)


def _first(scores: np.ndarray, chosen: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest chosen scores; equal ones in order of place, which is that of ids."""
    at = np.flatnonzero(chosen)
    if len(at) > n:
        least = np.partition(scores[at], len(at) - n)[len(at) - n]
        at = at[scores[at] >= least]
    return at[np.argsort(-scores[at], kind="stable")][:n]


def _columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [table.column(n).to_numpy() for n in names]


def _positives_of_block(n: int) -> Callable:
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        (anchor_ids, anchor_labels), (ids, labels) = _columns(anchors, "id", "label"), _columns(rows, "id", "label")
        found = []
        for start, scores in _scores(anchors, rows):
            for i, of_anchor in enumerate(scores, start):
                at = _first(of_anchor, (labels == anchor_labels[i]) & (ids != anchor_ids[i]), n)
                found.append((np.full(len(at), anchor_ids[i]), ids[at], of_anchor[at]))
        columns = [np.concatenate([np.zeros(0, np.int64), *c]) for c in zip(*found)] or [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("anchor", "id", "score"), columns)))

    return run


def _keys_of_block(n: int, low: int, high: int) -> Callable:
    """Keys of the negatives that can be among the first ``n`` of a positive's window."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        (anchor_ids, anchor_labels), (ids, labels) = _columns(anchors, "id", "label"), _columns(rows, "id", "label")
        windows = anchors.column("positives").to_pylist()
        keys = []
        for start, scores in _scores(anchors, rows):
            for i, of_anchor in enumerate(scores, start):
                ranges = {(-(-low * p["score"] // 100), high * p["score"] // 100) for p in windows[i]}
                least, most = min(ranges)[0], max(top for _, top in ranges)
                near = np.flatnonzero((of_anchor >= least) & (of_anchor <= most) & (labels != anchor_labels[i]))
                found = set()
                for bottom, top in ranges:
                    inside = (of_anchor[near] >= bottom) & (of_anchor[near] <= top)
                    found.update(near[_first(of_anchor[near], inside, n)].tolist())
                keys += [_pack(int(anchor_ids[i]), int(of_anchor[j]), True, int(ids[j])) for j in found]
        return pa.table({"key": pa.array(keys, pa.binary())})

    return run


def _windows(n: int, low: int, high: int) -> Callable:
    """Reads sorted keys; holds the open windows of one anchor and nothing else."""

    def run(keys: Iterable[tuple[bytes, None]]) -> Iterator[tuple[int, int, int, int, int, int]]:
        current, open_windows = None, []  # of each window: positive, its score, negatives found
        for key, _ in keys:
            anchor, score, negative, row = _unpack(key)
            if anchor != current:
                current, open_windows = anchor, []
            if not negative:
                open_windows.append([row, score, 0])
                continue
            open_windows = [w for w in open_windows if w[2] < n and 100 * score >= low * w[1]]
            for window in open_windows:
                if 100 * score <= high * window[1]:
                    window[2] += 1
                    yield anchor, window[0], window[2], row, window[1], score

    return run


def mine(
    rows: DataFrame, anchors: DataFrame, vector: str = "embedding", row_id: str = "vec_id", label: str = "label",
    positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100, scale: int = 256,
) -> DataFrame:
    """The first ``negatives`` hard negatives for each positive of each anchor.

    Rows score by their inner product with the anchor, in whole numbers: components are rounded down to
    multiples of 1 / ``scale``.  Higher scores come first, then smaller ids.  An anchor's positives are the
    first ``positives`` other rows of its label; negatives have another label and ``low`` to ``high`` per cent
    of the positive's score.  Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.  No negative reaches that share of a score below zero.

    ``anchors`` has the columns of ``rows``.  Rows with a null id or label, without a vector, or with a null
    or non-finite component take no part.  Of rows that share an id, the one with the smallest label and
    vector counts.  Shorter vectors count as if filled with zeros; huge components count as 2,097,151 multiples.
    """
    if high > 100:
        raise ValueError("negatives that score higher than their positive are not hard but wrong")

    def own(table: DataFrame) -> DataFrame:
        known = with_finite_vector(table, vector).where(F.col(row_id).isNotNull() & F.col(label).isNotNull())
        columns = [F.col(row_id).cast("long").alias("id"), F.col(label).alias("label"), whole_numbers(vector, scale).alias("vector")]
        return known.select(*columns).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("v")).select("id", "v.*")

    spark = rows.sparkSession
    rows, anchors = checkpoint(own(rows)), checkpoint(own(anchors))
    row_blocks, anchor_blocks = (max(1, -(-t.count() // size)) for t, size in ((rows, ROWS), (anchors, ANCHORS)))

    def block(salt: int, n: int):
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")

    def numbers(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    placed = rows.withColumn("row_block", block(1, row_blocks)).withColumn("anchor_block", numbers(anchor_blocks))

    def against_all(some: DataFrame, task: Callable, schema: str) -> DataFrame:
        met = some.withColumn("anchor_block", block(2, anchor_blocks)).withColumn("row_block", numbers(row_blocks))
        return met.groupBy("anchor_block", "row_block").cogroup(placed.groupBy("anchor_block", "row_block")).applyInArrow(task, schema)

    best = against_all(anchors, _positives_of_block(positives), "anchor long, id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score"), "id"))
    best = best.withColumn("place", place).where(F.col("place") <= positives).groupBy(F.col("anchor").alias("id"))
    best = best.agg(F.collect_list(F.struct("score", F.col("id").alias("row"))).alias("positives"))
    best = checkpoint(best)

    negative_keys = against_all(anchors.join(best, "id"), _keys_of_block(negatives, low, high), "key binary")
    opened = best.select("id", F.inline("positives"))
    keys = negative_keys.rdd.map(lambda r: (bytes(r[0]), None)).union(opened.rdd.map(lambda r: (_pack(r[0], r[1], False, r[2]), None)))
    partitions = max(keys.getNumPartitions() // 2, 1)
    in_order = keys.repartitionAndSortWithinPartitions(partitions, lambda key: xxh3_64_intdigest(key[:8]))
    found = in_order.mapPartitions(_windows(negatives, low, high))
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return spark.createDataFrame(found, schema)
