"""Document fingerprints by MinHash.

Each of 128 universal hash functions permutes the hashes of a text's word shingles and keeps the
least.  The share of places in which two signatures agree estimates the Jaccard similarity of the
two sets of shingles.  Of each least value 16 bits are stored, so chance agreement is 1 in 65,536.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.words import codes, utf8
from basketlens.session import checkpoint

PERMUTATIONS = 128
SHINGLE = 5
SIMILARITY = 0.8

_random = np.random.default_rng(20240607)
_FACTORS = _random.integers(0, 1 << 32, PERMUTATIONS, np.uint32) | np.uint32(1)
_TERMS = _random.integers(0, 1 << 32, PERMUTATIONS, np.uint32)


def shingles(text: bytes, words: int = SHINGLE) -> np.ndarray:
    """32-bit hashes of all runs of ``words`` words; a shorter text is one run, an empty one has none."""
    found = codes(text.split())
    if not len(found):
        return np.zeros(0, np.uint32)
    size = min(words, len(found))
    total = np.zeros(len(found) - size + 1, np.uint64)
    for at in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + found[at : at + len(total)]
    total = (total ^ total >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return (total >> np.uint64(32)).astype(np.uint32)


def signature(hashes: np.ndarray) -> np.ndarray:
    """128 numbers of 16 bits; all zero without shingles."""
    if not len(hashes):
        return np.zeros(PERMUTATIONS, np.uint16)
    least = np.full(PERMUTATIONS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(hashes), 1024):
        part = hashes[at : at + 1024]
        np.minimum(least, (part * _FACTORS[:, None] + _TERMS[:, None]).min(axis=1), out=least)
    # the low bits of a product depend on few bits of the hash
    return (least * np.uint32(0x85EBCA6B) >> np.uint32(16)).astype(np.uint16)


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Estimated Jaccard similarity of two signatures, 0 to 1."""
    return float(np.mean(one == other))


def _text_of(signature_: np.ndarray) -> str:
    return signature_.astype(">u2").tobytes().hex()


def in_order(docs: DataFrame, key: str, column: str) -> DataFrame:
    """The rows by descending ``key``, ready to be read in turn: ``part``, ``guest``, ``key``, ``column``.

    The keys are cut into ranges, and a task gets whole ranges in order.  Each range ends with a
    guest, a copy of the row that follows in the next range; after the last range that is the
    first row of all.  Equal keys follow by ``column``, null keys come last.  Only the ranges'
    first keys pass through the driver.
    """
    n = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63))).alias("key"), F.col(key).cast("long").alias("id"), F.col(column).alias(column))
    shares = F.array(*[F.lit(i / n) for i in range(1, n)])
    cuts = sorted(set(rows.agg(F.percentile_approx("key", shares, 10 * n)).first()[0] or ()))
    rows = rows.select(F.size(F.filter(F.lit(cuts).cast("array<long>"), lambda cut: cut >= F.col("key"))).alias("part"), F.lit(False).alias("guest"), "*")
    firsts = [tuple(r) for r in rows.groupBy("part").agg(F.max("key")).orderBy("part").collect()]
    if not firsts:
        return rows
    goes_to = F.create_map(*[F.lit(x) for i, (_, first) in enumerate(firsts) for x in (first, firsts[i - 1][0])])
    heads = rows.where(F.col("key").isin([first for _, first in firsts])).groupBy("key").agg(F.max(column).alias(column))
    guests = heads.select(goes_to[F.col("key")].alias("part"), F.lit(True).alias("guest"), "key", F.lit(None).cast("long").alias("id"), column)
    return rows.unionByName(guests).repartition(n // 4, "part").sortWithinPartitions("part", "guest", F.desc("key"), F.desc(column))


def fingerprints_and_edits(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint of each whole text, and of an edited copy, with their likeness.

    The edited copy has its last third (code points, rounded down) replaced by as much of the
    beginning of the document that follows in descending doc_id; the last one is followed by the first.
    ``near_edited`` and ``near_next`` (0 to 1) compare a text's fingerprint with that of its edited
    copy and with that of the document that follows.  Null texts count as empty; texts without words
    share a fingerprint of zeros.  One row per row of ``docs``.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None  # the row that waits for its follower
        for batch in batches:
            out = []
            for part, guest, doc, now in zip(batch["part"], batch["guest"], batch["id"], batch["text"]):
                now_signature = signature(shingles(now.encode()))
                if before and before[0] == part:
                    _, old, old_text, old_signature = before
                    third = len(old_text) // 3
                    copy = (old_text[: len(old_text) - third] + now[:third]).encode()
                    copy_signature = signature(shingles(copy))
                    out.append((old, len(old_text), sha256(copy).hexdigest(), _text_of(old_signature), _text_of(copy_signature), likeness(old_signature, copy_signature), likeness(old_signature, now_signature)))
                before = None if guest else (part, None if pd.isna(doc) else int(doc), now, now_signature)
            yield pd.DataFrame(out, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]).astype({"doc_id": "Int64"})

    rows = in_order(docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text")), "doc_id", "text")
    return rows.mapInPandas(run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def similar_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> tuple[DataFrame, DataFrame]:
    """Classes of texts with the same shingles, and all links between classes.

    The first table has ``doc_id`` and ``class_id``, the smallest doc_id with the same set of
    five-word shingles.  The second has ``a``, ``b`` (class ids, a < b) and ``jaccard``, for the pairs
    of classes whose sets have a Jaccard similarity of at least ``similarity``.  Candidates agree in
    one of 32 bands of the signature, which misses one pair in ten million at 0.8; each is verified on
    the full sets.  Rows with a null doc_id and texts without words are left out of both.
    """

    @F.pandas_udf("array<long>")
    def sets(texts: pd.Series) -> pd.Series:
        return pd.Series([np.unique(shingles(t)).astype(np.int64) for t in texts])

    @F.pandas_udf("array<long>")
    def bands(found: pd.Series) -> pd.Series:
        return pd.Series([signature(np.asarray(x, np.int64).astype(np.uint32)).view(np.int64) for x in found])

    rows = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("doc_id"), sets(utf8(text)).alias("found"))
    rows = checkpoint(rows.where(F.size("found") > 0).withColumn("same", F.xxhash64("found")))
    classes = rows.groupBy("same").agg(F.min("doc_id").alias("class_id"))
    members = checkpoint(rows.join(classes, "same").select("doc_id", "class_id", "found"))
    texts = members.where("doc_id = class_id").dropDuplicates(["class_id"]).select("class_id", "found")
    keys = texts.select("class_id", F.posexplode(bands("found")).alias("band", "key"))
    other = keys.select(F.col("class_id").alias("b"), "band", "key")
    pairs = keys.select(F.col("class_id").alias("a"), "band", "key").join(other, ["band", "key"]).where("a < b").select("a", "b").distinct()
    pairs = pairs.join(texts.select(F.col("class_id").alias("a"), F.col("found").alias("of_a")), "a").join(texts.select(F.col("class_id").alias("b"), F.col("found").alias("of_b")), "b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    links = pairs.select("a", "b", (shared / (F.size("of_a") + F.size("of_b") - shared)).alias("jaccard")).where(F.col("jaccard") >= similarity)
    return members.select("doc_id", "class_id"), links
