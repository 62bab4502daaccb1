"""Remove passages that occur more than once in a corpus, to the byte.

A byte goes if it lies in any string of 400 bytes that also starts elsewhere, in another text or the
same.  As in prefix-free parsing, texts are cut into phrases where a rolling hash of eight bytes hits a
trigger.  Triggers depend on those bytes alone, so all copies of a passage are cut alike, and windows of
400 bytes can be compared phrase by phrase instead of byte by byte:

1. Window starts up to the next trigger form a block.  What all windows of a block have in common is its
   core.  Only blocks with a repeated core can hold repeated windows; most texts drop out here.
2. Where a block's whole context (the union of its windows) is repeated, all its windows are.
3. What is left are the ends of repeated passages.  There each different context is looked at once,
   window by window.

Strings are compared by 64-bit hashes and never gathered: each step counts equal hashes, with partial
counts before the shuffle, so a passage in a third of all texts needs no task of its own.  Python reads texts
and spans where Arrow holds them, without an object for each, which would take several times their room.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.words import utf8
from basketlens.session import work_path

WINDOW = 400
TRIGGER_BYTES, TRIGGER_BITS = 8, 6
BLOCK = 64
#: Bytes of text that are hashed at once.
CHUNK = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTES = np.random.default_rng(400).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2^64."""
    up = np.full(1 << bits, _BASE, np.uint64)
    down = np.full(1 << bits, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, out=up), np.cumprod(down, out=down)


class Hashes:
    """Hashes of any slices of a run of bytes, in constant time each."""

    def __init__(self, data: np.ndarray):
        bits = max(CHUNK.bit_length(), (len(data) + 1).bit_length())  # one size serves nearly all texts
        up, self.down = _powers(bits)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * up[: len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        found = (self.sums[end] - self.sums[start]) * self.down[start]
        found = (found ^ found >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        return found ^ found >> np.uint64(32)


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of several ranges, ends included."""
    sizes = np.maximum(ends - starts + 1, 0)
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def blocks(data: np.ndarray, ends: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, ...]:
    """All window starts of joined texts, given their ends, in blocks: text number, first and last start, core, context."""
    begins = np.r_[0, ends[:-1]]
    hashes = Hashes(data)
    reach = window - TRIGGER_BYTES
    grams = np.lib.stride_tricks.sliding_window_view(data, TRIGGER_BYTES)
    grams = np.ascontiguousarray(grams).view("<u8").ravel() if len(data) >= TRIGGER_BYTES else np.zeros(0, np.uint64)
    triggers = np.flatnonzero(grams * np.uint64(_BASE) >> np.uint64(64 - TRIGGER_BITS) == 0)
    text = np.searchsorted(ends, triggers, "right")
    inside = triggers + TRIGGER_BYTES <= ends[text]
    triggers, text = triggers[inside], text[inside]
    before = np.r_[-1, triggers[:-1]]
    found = []
    for far in range(0, reach + 1, BLOCK):
        core = triggers - far
        first = np.maximum.reduce([before + 1, core - BLOCK + 1, triggers - reach, begins[text]])
        last = np.minimum(core, ends[text] - window)
        at = np.flatnonzero(first <= last)
        first, last, core = first[at], last[at], core[at]
        place = (core - first) << 8 | (core - last)
        context = hashes(first, last + window) ^ place.astype(np.uint64) * np.uint64(_BYTES[0])
        found.append((text[at], first, last, hashes(core, core + window - BLOCK + 1), context))
    # windows without any trigger stand for themselves: before a trigger that is too far, or before a text's end
    stops = np.r_[triggers - reach - 1, ends - window]
    owner = np.r_[text, np.arange(len(ends))]
    last_of_text = np.searchsorted(triggers, ends) - 1
    previous = np.r_[before, np.where(last_of_text >= 0, np.r_[triggers, -1][last_of_text], -1)]
    alone_first = np.maximum(previous + 1, begins[owner])
    alone_last = np.minimum(stops, ends[owner] - window)
    alone = _ranges(alone_first, alone_last)
    own = hashes(alone, alone + window)
    found.append((np.searchsorted(ends, alone, "right"), alone, alone, own, own))
    number, first, last, core, context = map(np.concatenate, zip(*found))
    return number, first - begins[number], last - begins[number], core, context


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Keys, joined bytes and ends of some texts at a time."""
    for batch in batches:
        if batch.num_rows:
            keys, texts = batch.column("key").to_numpy(), batch.column("text")
            _, offsets, data = texts.buffers()
            offsets = np.frombuffer(offsets, np.int64 if pa.types.is_large_binary(texts.type) else np.int32)
            offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
            data = np.frombuffer(data, np.uint8)
            cuts = np.flatnonzero(np.diff((offsets[1:] - offsets[0]) // CHUNK)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(texts)]):
                yield keys[a:b], data[offsets[a] : offsets[b]], offsets[a + 1 : b + 1] - offsets[a]


def _batch(schema: str, **columns: np.ndarray) -> pa.RecordBatch:
    """Columns with the types of ``schema``."""
    kinds = {"long": np.int64, "int": np.int32, "boolean": np.bool_}
    types = dict(c.split() for c in schema.split(", "))
    return pa.RecordBatch.from_pydict({name: pa.array(columns[name].astype(kinds[kind])) for name, kind in types.items()})


BLOCKS = "core long, context long, n int, key long, first int, last int"
WINDOWS = "hash long, key long, first int, known boolean"


def _ranges_of(lists: pa.Array, *names: str) -> Iterator[tuple[np.ndarray, ...] | None]:
    """The fields of each list of structs as arrays; None for a null."""
    for item in lists:
        yield tuple(item.values.field(n).to_numpy(zero_copy_only=False) for n in names) if item.is_valid else None


def _cut(window: int):
    """Blocks of texts: a row for each different context of a chunk, and one for each range that repeats within it.

    Long runs of one word have a block every few bytes; their starts come as one range, which has a core of
    its own and counts twice, so that it passes for repeated.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, data, text_ends in _chunks(batches):
            number, first, last, core, context = blocks(data, text_ends, window)
            order = np.lexsort((core, context))
            new = np.r_[True, (context[order[1:]] != context[order[:-1]]) | (core[order[1:]] != core[order[:-1]])][: len(order)]
            times = np.diff(np.r_[np.flatnonzero(new), len(order)])
            one, often = order[new], np.sort(order[np.repeat(times > 1, times)])
            often = often[np.lexsort((first[often], number[often]))]
            starts = np.r_[True, (number[often[1:]] != number[often[:-1]]) | (first[often[1:]] > last[often[:-1]] + 1)][: len(often)]
            begins = often[starts]
            ends = often[np.r_[np.flatnonzero(starts)[1:], len(often)] - 1] if len(often) else often
            yield _batch(BLOCKS, core=core.view(np.int64)[one], context=context.view(np.int64)[one], n=np.minimum(times, 2), key=keys[number[one]], first=first[one], last=last[one])
            if len(often):
                own = (keys[number[begins]] ^ (first[begins] + 1) * 0x5851F42D4C957F2D).astype(np.int64)
                yield _batch(BLOCKS, core=own, context=own, n=np.full(len(own), 2), key=keys[number[begins]], first=first[begins], last=last[ends])

    return run


def _single_windows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, (first, last, known) in zip(batch.column("key").to_numpy(), batch.column("text"), _ranges_of(batch.column("wanted"), "first", "last", "known")):
                hashes = Hashes(np.frombuffer(zstandard.decompress(text.as_buffer()), np.uint8))
                starts = _ranges(first, last)
                repeated = np.repeat(known, last - first + 1)
                yield _batch(WINDOWS, hash=hashes(starts, starts + window).view(np.int64), key=np.full(len(starts), key), first=starts, known=repeated)

    return run


def _stored(df: DataFrame) -> DataFrame:
    """``df``, written to the shared folder and read again; a compressed table takes a third of a checkpoint's space."""
    path = work_path(df.sparkSession, "repeats")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def _squeezed(column: str) -> Column:
    """Bytes under zstandard, for shuffles of whole texts: about 60 per cent of what Spark's own codec leaves."""

    @F.arrow_udf("binary")
    def squeeze(texts: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor(level=3).compress
        return pa.array((compress(t.as_buffer()) for t in texts), pa.binary())

    return squeeze(column)


def repeated_windows(docs: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """Starts of all repeated windows: ``key`` (hash of the text) and ``spans``, a list of ``first`` and ``last`` start."""
    texts = docs.select(F.xxhash64(utf8(text)).alias("key"), utf8(text).alias("text")).where(F.octet_length("text") >= window)
    rows = texts.mapInArrow(_cut(window), BLOCKS)
    again = rows.groupBy("core").agg(F.sum("n").alias("times")).where("times > 1").select("core")
    rows = _stored(rows.join(again, "core"))
    contexts = rows.groupBy("core", "context").agg(F.sum("n").alias("n"), F.min(F.struct("key", "first", "last")).alias("one"))
    contexts = _stored(contexts)
    whole = rows.drop("n").join(contexts.where("n > 1").select("core", "context"), ["core", "context"]).select("key", "first", "last")
    # passages' ends: contexts that share a core with other contexts
    mixed = contexts.groupBy("core").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1").select("core")
    ends = contexts.join(mixed, "core").select("one.*", (F.col("n") > 1).alias("known"))
    ends = ends.groupBy("key").agg(F.collect_list(F.struct("first", "last", "known")).alias("wanted"))
    single = texts.select("key", _squeezed("text").alias("text")).join(ends, "key").mapInArrow(_single_windows(window), WINDOWS)
    single = _stored(single)
    twice = single.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    found = single.where("not known").join(twice, "hash").select("key", "first", F.col("first").alias("last"))
    return whole.unionByName(found).groupBy("key").agg(F.collect_set(F.struct("first", "last")).alias("spans"))


def _kept(text: bytes, spans: tuple[np.ndarray, np.ndarray] | None, window: int) -> tuple[bytes, int]:
    """What is left of a text, and how many runs were removed."""
    if spans is None:
        return text, 0
    out, runs, at = [], 0, 0
    for first, last in sorted(zip(*(s.tolist() for s in spans))):
        if first > at or not runs:
            out.append(text[at:first])
            runs += 1
        at = max(at, last + window)
    return b"".join(out) + text[at:], runs


def remove_repeats(docs: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """``row`` (the other columns of ``docs``), ``n_bytes``, ``kept`` (bytes that are left) and ``n_spans`` (removed runs).

    Each byte goes that lies in a string of ``window`` bytes which starts at two places or more, in any
    texts, overlaps included.  All copies go, none is spared.  Null texts count as empty.  Repeated rows are
    copies of each other.  One row per row of ``docs``.
    """
    found = repeated_windows(docs, text, window).withColumnRenamed("key", "_key")

    @F.arrow_udf("kept binary, n_spans long")
    def left(texts: pa.Array, spans: pa.Array) -> pa.Array:
        runs = []

        def kept() -> Iterator[bytes]:
            for text, found in zip(texts, _ranges_of(spans, "first", "last")):
                rest, n = _kept(zstandard.decompress(text.as_buffer()), found, window)
                runs.append(n)
                yield rest

        return pa.StructArray.from_arrays([pa.array(kept(), pa.binary()), pa.array(runs, pa.int64())], ["kept", "n_spans"])

    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text])
    rows = docs.select(others.alias("row"), F.octet_length(utf8(text)).cast("long").alias("n_bytes"), utf8(text).alias("_text"), F.xxhash64(utf8(text)).alias("_own"))
    rows = rows.withColumn("_text", _squeezed("_text"))
    rows = rows.join(found, F.col("_own") == F.col("_key"), "left")
    return rows.select("row", "n_bytes", left("_text", "spans").alias("left")).select("row", "n_bytes", "left.kept", "left.n_spans")


def readable(data: str) -> Column:
    """Text of UTF-8 bytes; parts of characters that were cut in half are left out."""

    @F.pandas_udf("string")
    def decoded(column: pd.Series) -> pd.Series:
        return column.map(lambda x: bytes(x).decode("utf-8", "ignore"))

    return decoded(data)
