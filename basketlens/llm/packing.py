"""Pack documents into training sequences of several permitted lengths by best fit.

Pieces of documents go into the open sequence that they fill best, longest pieces first.  When a piece
fits into none, a sequence is opened in which words cost least: for each permitted length, the pieces still to
come tell how far it would be filled, and ``Cost`` what it takes to train on it.  In the end each sequence
shrinks to the shortest permitted length that holds its contents.

The pieces are dealt by hash into groups of about equal size, each packed in one task.  With thousands of
pieces to a group, groups cost next to no space.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTHS = (256, 512, 1024, 2048)
#: Words that are packed together in one group.
GROUP = 4_000_000


@dataclass(frozen=True)
class Cost:
    """What it takes to train on a sequence, in words that cost nothing but themselves.

    Each sequence has an ``overhead``, which speaks for long ones.  Attention speaks for short ones: its cost grows
    with the square of the length, and at ``attention`` words is as high as that of all else.
    """

    overhead: float = 16
    attention: float = 8192

    def __call__(self, length: int) -> float:
        return self.overhead + length + length**2 / self.attention


def _filled(room: int, ascending: np.ndarray, ends: np.ndarray, left: int) -> int:
    """Words that the first ``left`` of the sizes put into ``room``, the largest that fits first; ``ends`` are running sums from 0."""
    free = room
    while left := min(left, int(ascending.searchsorted(free, "right"))):
        rest = int(ends.searchsorted(ends[left] - free))  # pieces from here to ``left`` fit together
        free -= int(ends[left] - ends[rest])
        left = rest
    return room - free


def best_fit(sizes: np.ndarray, lengths: tuple[int, ...] = LENGTHS, cost: Cost = Cost()) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack sizes that are sorted in descending order, the largest no longer than the greatest length.

    Returns for each piece its sequence (from 0) and its place in it, and for each sequence its length.
    """
    lengths = tuple(sorted(lengths))
    costs = {n: cost(n) for n in lengths}
    ascending = sizes[::-1].copy()
    ends = np.r_[0, np.cumsum(ascending)]
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    used: list[int] = []
    opened: list[int] = []
    rooms: list[int] = []  # different free spaces, sorted, and the sequences that have each
    by_room: dict[int, list[int]] = {}
    for i, size in enumerate(sizes.tolist()):
        at = bisect_left(rooms, size)
        if at < len(rooms):
            room = rooms[at]
            which = by_room[room].pop()
            if not by_room[room]:
                del by_room[room], rooms[at]
        else:
            left = len(sizes) - i - 1
            room = min((n for n in lengths if n >= size), key=lambda n: (costs[n] / (size + _filled(n - size, ascending, ends, left)), n))
            which = len(used)
            used.append(0)
            opened.append(room)
        bins[i], offsets[i] = which, used[which]
        used[which] += size
        left = room - size
        if left:
            if left not in by_room:
                by_room[left] = []
                insort(rooms, left)
            by_room[left].append(which)
    held = np.array(lengths)
    return bins, offsets, held[np.searchsorted(held, used)] if used else held[:0]


def _pieces(longest: int):
    some_words = re.compile(rb"(?:\s*+\S++){1,%d}+\s*+" % longest)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                for number, part in enumerate(some_words.findall(text) if not text.isspace() else []):
                    rows.append((doc_id, number, len(part.split()), part))
                    if len(rows) == 5000:
                        yield pd.DataFrame(rows, columns=["doc_id", "piece", "n_words", "part"])
                        rows = []
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "n_words", "part"])

    return cut


def pack(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lengths: tuple[int, ...] = LENGTHS, cost: Cost = Cost(), with_text: bool = True) -> DataFrame:
    """All words of ``docs``, packed: one row per piece of a document.

    Columns: ``doc_id``; ``piece``, from 0 within the document; ``n_words``; ``sequence_id``; ``length``, the
    sequence's permitted length; ``position``, where in the sequence the piece begins; and ``text``, as it
    stands in the document (null without ``with_text``).  A document longer than the greatest length is cut before
    words into pieces of that length and a rest, which join to its exact text.  Null texts and texts without words need no space and have no row.  Repeated rows
    and rows with a null doc_id are packed like any other.
    """
    longest = max(lengths)
    # as text is packed as it stands, its bytes tell how many groups are needed
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    groups = 1 + total // (6 * GROUP)
    own = docs.select(F.col(doc_id).cast("string").alias("doc_id"), F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"))
    pieces = own.mapInPandas(_pieces(longest), "doc_id string, piece int, n_words int, part binary")
    part = F.col("part").cast("string") if with_text else F.lit(None).cast("string")
    pieces = pieces.select(F.pmod(F.xxhash64("doc_id", "piece", "part"), F.lit(groups)).alias("group"), F.col("doc_id").cast("long").alias("doc_id"), "piece", "n_words", part.alias("text"))

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["n_words", "doc_id", "piece"], ascending=[False, True, True], kind="stable", ignore_index=True)
        bins, offsets, held = best_fit(rows["n_words"].to_numpy(), lengths, cost)
        group = int(rows["group"].iloc[0])
        return rows.drop(columns="group").assign(sequence_id=(group << 32) + bins, length=held[bins], position=offsets)

    schema = "doc_id long, piece int, n_words int, text string, sequence_id long, length int, position int"
    return pieces.groupBy("group").applyInPandas(fill, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence of ``pack``: ``sequence_id``, ``length``, ``n_words``, ``doc_ids`` and ``text``, in order of position."""
    parts = F.array_sort(F.collect_list(F.struct("position", "doc_id", "text")))
    found = packed.groupBy("sequence_id").agg(F.first("length").alias("length"), F.sum("n_words").alias("n_words"), parts.alias("parts"))
    return found.select("sequence_id", "length", "n_words", F.col("parts.doc_id").alias("doc_ids"), F.array_join("parts.text", "\n").alias("text"))
