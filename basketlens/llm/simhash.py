"""Near-duplicate documents by SimHash fingerprints, found through Golay-code keys.

A fingerprint has 64 bits, each the majority of that bit over the hashes of all word shingles.
Two documents are linked when their fingerprints differ in at most four bits.

Linked fingerprints are found exactly, without comparing all pairs.  The 64 bits are cut into
three segments.  Of four differing bits at most two fall into some two of the segments, and
words of up to 23 bits that differ in at most two bits share a codeword among the few that
``golay.nearby`` gives.  So each fingerprint is filed under the pairs of its codewords, for each
two segments, and is compared with what is filed under the same key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from basketlens.llm import golay
from basketlens.llm.components import components
from basketlens.llm.words import utf8
from basketlens.session import checkpoint

SEGMENTS = ((0, 21), (21, 21), (42, 22))
MAX_DISTANCE = 4
#: Runs of one key up to this length are compared by shifting the whole column.
SHORT_RUN = 24
#: Rows compared at once.
CHUNK = 1 << 20


def fingerprint_of(text: bytes, shingle: int) -> int:
    """SimHash of one text, as an unsigned number; a text without words gives zero."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    last = min(shingle, len(words)) - 1
    starts = (ends - lengths)[: len(words) - last].tolist()
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, ends[last:].tolist())), np.uint64, len(starts))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at : at + 65536]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, text: str = "text", shingle: int = 4) -> DataFrame:
    """``docs`` with a column ``simhash`` (bigint with the fingerprint's 64 bits)."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint_of(t, shingle) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return docs.withColumn("simhash", simhash(utf8(text)))


def _file_under_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 8192):
            part = batch.iloc[at : at + 8192]
            prints, nodes = part["simhash"].to_numpy(np.int64), part["node"].to_numpy(np.int64)
            words = [golay.nearby(prints.view(np.uint64) >> np.uint64(low) & np.uint64((1 << bits) - 1), bits) for low, bits in SEGMENTS]
            for number, (i, j) in enumerate(((0, 1), (0, 2), (1, 2))):
                first, second = words[i][:, :, None], words[j][:, None, :]
                row, *_ = at_keys = np.nonzero((first >= 0) & (second >= 0))
                keys = (number << 24 | first << 12 | second)[at_keys]
                yield pd.DataFrame({"key": keys.astype(np.int32), "simhash": prints[row], "node": nodes[row]})


def _links_of_run(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is linked in a long run, without listing all pairs."""
    left, ones, others = np.arange(len(prints)), [], []
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= distance
            found = left[near]
            ones.append(np.full(len(found), at))
            others.append(found)
            reached.extend(found)
            left = left[~near]
    return np.concatenate([*ones, left]), np.concatenate([*others, left])


def _compare(keys: np.ndarray, prints: np.ndarray, nodes: np.ndarray, distance: int) -> pd.DataFrame:
    """Links between rows that stand under one key; ``keys`` is sorted."""
    prints = prints.view(np.uint64)  # bitwise_count takes the absolute value of signed numbers
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    lengths = np.diff(np.r_[starts, len(keys)])
    ones, others = [], []
    short = np.repeat((lengths > 1) & (lengths <= SHORT_RUN), lengths)
    k, p, n = keys[short], prints[short], nodes[short]
    for lag in range(1, min(SHORT_RUN, len(k))):
        at = np.flatnonzero(k[lag:] == k[:-lag])
        if not len(at):
            break
        at = at[np.bitwise_count(p[at] ^ p[at + lag]) <= distance]
        ones.append(n[at])
        others.append(n[at + lag])
    for start, length in zip(starts[lengths > SHORT_RUN], lengths[lengths > SHORT_RUN]):
        one, other = _links_of_run(prints[start : start + length], distance)
        ones.append(nodes[start + one])
        others.append(nodes[start + other])
    found = pd.DataFrame({"a": np.concatenate([*ones, nodes[:0]]), "b": np.concatenate([*others, nodes[:0]])})
    return found[found["a"] != found["b"]].drop_duplicates()


def _links(distance: int):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) < CHUNK:
                continue
            rows = pd.concat(held, ignore_index=True)
            whole = int(np.searchsorted(rows["key"].to_numpy(), rows["key"].iloc[-1]))
            if whole:
                yield _compare(*(rows[c].to_numpy()[:whole] for c in ("key", "simhash", "node")), distance)
            held = [rows.iloc[whole:]]
        if held:
            rows = pd.concat(held, ignore_index=True)
            if len(rows):
                yield _compare(*(rows[c].to_numpy() for c in ("key", "simhash", "node")), distance)

    return compare


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4, distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per document: ``doc_id``, ``text_hash``, ``simhash`` and ``component_id``.

    ``component_id`` is the smallest doc_id that can be reached over links, the document's own
    included.  ``text_hash`` tells apart rows that share a doc_id.  Null texts count as empty;
    all texts without words have fingerprint zero and are linked.  Repeated rows stay; rows with
    a null doc_id take part, and their component is null if no member has an id.
    Only distinct fingerprints are compared, so copies cost nothing.  A key's rows (20 bytes for
    each distinct fingerprint) are compared in one task, which passes on only as many links as
    connect them.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"distance must be between 0 and {MAX_DISTANCE}")
    own = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    prints = checkpoint(fingerprints(own, "text", shingle).drop("text"))
    unnamed = F.xxhash64("simhash").bitwiseAND((1 << 62) - 1) + (1 << 62)
    nodes = checkpoint(prints.groupBy("simhash").agg(F.min("doc_id").alias("node")).select("simhash", F.coalesce("node", unnamed).alias("node")))
    filed = nodes.mapInPandas(_file_under_keys, "key int, simhash long, node long")
    links = filed.repartition("key").sortWithinPartitions("key").mapInPandas(_links(distance), "a long, b long")
    grouped = nodes.join(components(links), "node", "left").select("simhash", F.coalesce("component", "node").alias("component_id"))
    named = F.when(F.col("component_id") < (1 << 62), F.col("component_id"))
    return prints.join(grouped, "simhash").select("doc_id", "text_hash", "simhash", named.alias("component_id"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4, distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest doc_id.

    Of rows that repeat that doc_id and text one stays.  A group without any doc_id keeps one row for each distinct text.
    """
    groups = near_duplicate_groups(docs, doc_id, text, shingle, distance)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    # rows of one doc_id can have several texts within a group: the smallest hash stays
    kept = kept.groupBy("component_id", F.when(F.col("doc_id").isNull(), F.col("text_hash")).alias("_apart")).agg(F.min("text_hash").alias("_hash"))
    kept = kept.select(F.col("component_id").alias("_id"), "_hash")
    rows = docs.select(F.col(doc_id).cast("long").alias("_own_id"), F.xxhash64(text).alias("_own_hash"), F.struct("*").alias("_row"))
    same = F.col("_own_id").eqNullSafe(F.col("_id")) & (F.col("_own_hash") == F.col("_hash"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["_own_id", "_own_hash"]).select("_row.*")
