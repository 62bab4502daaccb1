"""Token ids of a corpus in compressed blocks, from which any document can be read alone.

``write`` encodes texts with a public tokenizer, in order of their ids, and stores blocks of about a million
token ids as grammars (see ``grammar``).  Each block is a row of a Parquet table, with the documents that it
holds and their numbers of ids, so a reader skips blocks by their first and last document and expands only
what it needs.  Ids and symbols are stored as unsigned little-endian numbers of two or four bytes.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketlens.llm import grammar
from basketlens.llm.words import utf8

#: Token ids of a block, unless its last document is longer.
BLOCK = 1 << 20
#: Words whose ids a worker remembers, and the longest of them in bytes.
KNOWN_WORDS, LONGEST_KNOWN = 600_000, 40
_ENCODERS: dict[str, Callable[[bytes], bytes]] = {}

SHARDS = "part int, block int, before long, n_ids long, first_doc {0}, last_doc {0}, docs array<{0}>, lengths array<long>, first_rule long, rules binary, rule_lengths binary, body binary"


def _encoder(path: str, by_word: bool) -> Callable[[bytes], bytes]:
    """From a text to its ids, four bytes each."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    known: dict[bytes, bytes] = {}

    def ids(texts: list[bytes]) -> list[bytes]:
        found = tokenizer.encode_batch([t.decode("utf-8", "replace") for t in texts], add_special_tokens=False)
        return [np.array(f.ids, "<u4").tobytes() for f in found]

    def of_words(text: bytes) -> bytes:
        words = text.split()
        new = list({w for w in words if w not in known})
        known.update(zip(new, ids(new)))
        found = b"".join(map(known.__getitem__, words))
        for word in new:
            if len(word) > LONGEST_KNOWN:
                del known[word]
        if len(known) > KNOWN_WORDS:
            known.clear()
        return found

    return of_words if by_word else lambda text: ids([text])[0]


def _narrow(numbers: np.ndarray) -> bytes:
    """A byte for the width in bytes, then the numbers."""
    width = 2 if numbers.max(initial=0) < 1 << 16 else 4
    return bytes([width]) + numbers.astype(f"<u{width}").tobytes()


def _wide(stored: bytes) -> np.ndarray:
    return np.frombuffer(stored, f"<u{stored[0]}", offset=1).astype(np.uint32)


def _blocks(path: str, end_id: int, by_word: bool, id_type: pa.DataType) -> Callable:
    """Task that encodes the sorted documents of its partition and yields their blocks."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (path, by_word) not in _ENCODERS:  # lives as long as the Python worker
            _ENCODERS[path, by_word] = _encoder(path, by_word)
        encode, end = _ENCODERS[path, by_word], np.array([end_id], "<u4").tobytes()
        part, number, before = TaskContext.get().partitionId(), 0, 0
        docs, held = [], []

        def block() -> pa.RecordBatch:
            nonlocal number, before
            ids = np.frombuffer(b"".join(held), "<u4")
            found = grammar.compress(ids)
            lengths = [len(h) // 4 for h in held]
            rules, body = _narrow(found.pairs.ravel()), _narrow(found.body)
            row = [part, number, before, len(ids), docs[0], docs[-1], docs, lengths, found.first, rules, _narrow(found.lengths), body]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), id_type, id_type, pa.list_(id_type), pa.list_(pa.int64()), pa.int64(), *[pa.binary()] * 3]
            names = [f.split()[0] for f in SHARDS.format("x").split(", ")]
            number, before = number + 1, before + len(ids)
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

        size = 0
        for batch in batches:
            for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text")):
                docs.append(doc)
                held.append(encode(text.as_py()) + end)
                size += len(held[-1]) // 4
                if size >= BLOCK:
                    yield block()
                    docs, held, size = [], [], 0
        if docs:
            yield block()

    return run


def write(docs: DataFrame, path: str, tokenizer: str, end_id: int, by_word: bool = False, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every text with the tokenizer file ``tokenizer``, append ``end_id``, and write the blocks to ``path``.

    Documents stand in ascending order of ``doc_id``, null first; rows that share an id, in an order that
    reruns keep.  A null or empty text has only the end.  ``by_word`` is for tokenizers that drop white space
    and never join what it separates: each distinct word is then encoded once.
    """
    own = docs.select(F.col(doc_id).alias("doc"), utf8(text).alias("text")).withColumn("hash", F.xxhash64("text"))
    in_order = own.repartitionByRange("doc", "hash").sortWithinPartitions("doc", "hash", "text").drop("hash")
    id_field = own.schema["doc"].dataType
    arrow_type = own.select("doc").limit(0).toArrow().schema.field("doc").type
    blocks = in_order.mapInArrow(_blocks(tokenizer, end_id, by_word, arrow_type), SHARDS.format(id_field.simpleString()))
    blocks.write.parquet(path)


def _documents(wanted: frozenset | None) -> Callable:
    """Task that expands the wanted documents of its blocks, or all."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                value = {n: batch.column(n)[row].as_py() for n in ("before", "lengths", "first_rule", "rules", "rule_lengths", "body")}
                docs = batch.column("docs")[row].values
                found = grammar.Grammar(value["first_rule"], _wide(value["rules"]).reshape(-1, 2), _wide(value["rule_lengths"]).astype(np.int64), _wide(value["body"]))
                ends = np.cumsum(value["lengths"])
                starts = ends - value["lengths"]
                if wanted is None:
                    at, ids = np.arange(len(ends)), found.expand().astype("<u4").tobytes()
                    parts = [ids[4 * a : 4 * b] for a, b in zip(starts, ends)]
                else:
                    at = np.array([i for i, d in enumerate(docs.to_pylist()) if d in wanted], np.int64)
                    parts = [found.expand(int(starts[i]), int(ends[i])).astype("<u4").tobytes() for i in at]
                columns = [docs.take(pa.array(at)), pa.array(starts[at] + value["before"]), pa.array((ends - starts)[at]), pa.array(parts, pa.binary())]
                part = pa.array(np.full(len(at), batch.column("part")[row].as_py(), np.int32))
                yield pa.RecordBatch.from_arrays([part, *columns], ["part", "doc_id", "start", "n_tokens", "ids"])

    return run


def read(spark: SparkSession, path: str, wanted: list | None = None) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` of the stored documents.

    ``ids`` holds four bytes for each id, the end included.  With ``wanted``, a list of ids other than null,
    only these documents are read.
    """
    blocks = spark.read.parquet(path)
    # one total for each task that wrote: their running sum is small, however many documents there are
    totals = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    totals = totals.select("part", earlier.alias("earlier"))
    if wanted is not None:
        inside = [(F.col("first_doc").isNull() | (F.col("first_doc") <= w)) & (F.col("last_doc") >= w) for w in wanted]
        blocks = blocks.where(F.array_contains(F.array(*inside), True) if inside else F.lit(False))
    id_type = blocks.schema["first_doc"].dataType.simpleString()
    found = blocks.mapInArrow(_documents(None if wanted is None else frozenset(wanted)), f"part int, doc_id {id_type}, start long, n_tokens long, ids binary")
    return found.join(totals, "part").select("doc_id", (F.col("start") + F.col("earlier")).alias("start"), "n_tokens", "ids")
