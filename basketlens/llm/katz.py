"""Score texts with a Katz backoff model of word pairs.

A word follows another with its Good-Turing discounted share of what followed there in training, or else, by the
weight that the discounts leave, with its overall share.  All probabilities after a history add up to one, with a
single place for unseen words.

Counts of words and pairs grow with the corpus: they stay in Spark, dealt out over parts by word or pair, and what
a text needs of a part is looked up there.  The most frequent words and pairs are known to all tasks besides, which
saves most of the looking up and changes no result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.words import codes, utf8
from basketlens.session import work_path

#: So many words and pairs at most are known to all tasks.
HEAD = 65_535
FREQUENT_PAIRS = 1 << 18
END = b""
#: Pairs seen up to this often are discounted.
DISCOUNTED = 5
ADDED = 0.1


def _stored(df: DataFrame) -> DataFrame:
    path = work_path(df.sparkSession, "katz")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the different tokens, which of them each token is, and which text it is in."""
    split = [[*t.lower().split(), END] for t in texts]
    number: dict[bytes, int] = defaultdict(count().__next__)
    at = np.fromiter(map(number.__getitem__, chain.from_iterable(split)), np.int64)
    return codes(list(number)), at, np.repeat(np.arange(len(split)), [len(w) for w in split])


def _in_parts(batches: Iterator[pd.DataFrame], most: int = 1 << 22) -> Iterator[pd.DataFrame]:
    """The batches in parts of about ``most`` bytes of text, since lists of words take much more room."""
    for batch in batches:
        size = batch["text"].map(len).cumsum() // most
        for _, part in batch.groupby(size, sort=False):
            yield part


def _added_up(counted: Iterator[tuple[np.ndarray, ...]], names: list[str], most: int = 1 << 20) -> Iterator[pd.DataFrame]:
    """Add up the counts of equal items before they leave a task, which holds about ``most`` of them at a time.

    Each of ``counted`` has keys of items, their counts, and the columns ``names`` that belong to them.
    """
    held: list[tuple[np.ndarray, ...]] = []

    def total() -> tuple[np.ndarray, ...]:
        keys, n, *columns = (np.concatenate(c) for c in zip(*held))
        keys, first, place = np.unique(keys, return_index=True, return_inverse=True)
        return keys, np.bincount(place, n).astype(np.int64), *(c[first] for c in columns)

    def rows(found: tuple[np.ndarray, ...]) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(names, found[2:])) | {"n": found[1]})

    for each in counted:
        held.append(each)
        if sum(len(h[0]) for h in held) > most:
            held = [total()]
            if len(held[0][0]) > most // 2:
                yield rows(held[0])
                held = []
    if held:
        yield rows(total())


def _levels(counts: DataFrame) -> pd.DataFrame:
    """Rows of ``counts`` by the size of ``n``, in some hundred steps: the least ``n`` of each, its rows and their sum, highest first."""
    steps = counts.groupBy(F.floor(8 * F.log2("n")).alias("step")).agg(F.min("n").alias("least"), F.count("*").alias("rows"), F.sum("n").alias("n"))
    return steps.drop("step").toPandas().sort_values("least", ascending=False)


def _least_count(levels: pd.DataFrame, most: int) -> int:
    """The count from which on at most ``most`` rows remain."""
    fitting = levels["least"][levels["rows"].cumsum() <= most]
    return int(fitting.iloc[-1]) if len(fitting) else 1 << 62


def discounts(kinds: dict[int, int]) -> np.ndarray:
    """Good-Turing factors for counts from 0 to 5, from how many pairs occur 1 to 6 times."""
    n = np.array([kinds.get(r, 0) for r in range(DISCOUNTED + 2)], float)
    found = np.ones(DISCOUNTED + 1)
    if (n[1:] > 0).all():
        r = np.arange(1, DISCOUNTED + 1)
        common = (DISCOUNTED + 1) * n[-1] / n[1]
        found[1:] = ((r + 1) * n[2:] / (r * n[1:-1]) - common) / (1 - common)
    # where counts of counts are too few to go by, a plain discount serves
    plain = np.r_[1, 1 - 0.5 / np.arange(1, DISCOUNTED + 1)]
    return np.where((found > 0) & (found < 1), found, plain)


@dataclass
class Common:
    """The most frequent words by hash, with their counts and backoff weights (log10), and totals of all words."""

    hashes: np.ndarray
    counts: np.ndarray
    weights: np.ndarray
    total: int
    kinds: int

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        """The numbers of frequent words from 0, which take less room, and the hashes of others."""
        found = hashes.view(np.int64)
        if not len(self.hashes):
            return found
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, found)


def _pairs(texts: list[bytes], common: Common) -> tuple[np.ndarray, ...]:
    """Id of each token and of the one before, and the text it is in."""
    hashes, at, text = _tokens(texts)
    now = common.ids(hashes)[at]
    before = np.r_[0, now[:-1]]
    first = np.r_[True, text[1:] != text[:-1]]
    before[first] = common.ids(codes([END]))[0]  # a text begins where another ended
    return now, before, text


def pair_keys(history: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One number for both ids, as ``_pair_key`` has it in Spark."""
    word = word.view(np.uint64)
    return history ^ (word << np.uint64(32) | word >> np.uint64(32)).view(np.int64)


def _pair_key() -> Column:
    return F.col("history").bitwiseXOR(F.shiftleft("word", 32).bitwiseOR(F.shiftrightunsigned("word", 32)))


def _with_word(df: DataFrame, table: DataFrame, key: str, common: int) -> DataFrame:
    """Join ``table`` by the id in ``key``; the many rows of the ``common`` words stay where they are."""
    often = F.col(key).between(0, common - 1)
    return df.where(often).join(F.broadcast(table.where(often)), key).unionByName(df.where(~often).join(table.where(~often), key))


@dataclass
class Model:
    """``words``: id, n and weight (log10 of the backoff weight after it).  ``pairs``: pair (key of both ids) and gain, what having been seen adds to log10.  ``frequent``: the most frequent of them."""

    common: Common
    words: DataFrame
    pairs: DataFrame
    frequent: pd.DataFrame


def train(docs: DataFrame, text: str = "text") -> Model:
    """Count all words and pairs of ``docs``; null texts count as empty."""
    spark = docs.sparkSession
    texts = docs.select(utf8(text).alias("text"))

    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = (_tokens(list(batch["text"])) for batch in _in_parts(batches))
        return _added_up(((hashes, np.bincount(at, minlength=len(hashes)), hashes.view(np.int64)) for hashes, at, _ in found), ["hash"])

    words = _stored(texts.mapInPandas(count_words, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")))
    levels = _levels(words)
    total, kinds = int(levels["n"].sum()), int(levels["rows"].sum())
    often = (F.col("n") >= _least_count(levels, HEAD - 1)) | (F.col("hash") == int(codes([END]).view(np.int64)[0]))
    head = words.where(often).toPandas()
    head = head.assign(hash=head["hash"].to_numpy(np.int64).view(np.uint64)).sort_values("hash", ignore_index=True)
    common = Common(head["hash"].to_numpy(np.uint64), head["n"].to_numpy(np.int64), np.zeros(len(head)), total, kinds)
    shared = spark.sparkContext.broadcast(common)

    def count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = (_pairs(list(batch["text"]), shared.value) for batch in _in_parts(batches))
        return _added_up(((pair_keys(before, now), np.ones(len(now), np.int64), before, now) for now, before, _ in found), ["history", "word"])

    pairs = texts.mapInPandas(count_pairs, "history long, word long, n long")
    pairs = _stored(pairs.groupBy("history", "word").agg(F.sum("n").alias("n")))
    levels = _levels(pairs)
    factors = discounts(dict(zip(levels["least"], levels["rows"])))  # counts up to 6 are levels of their own
    factor = F.get(F.array(*map(F.lit, factors.tolist())), F.least("n", F.lit(DISCOUNTED + 1)).cast("int"))
    factor = F.coalesce(factor, F.lit(1.0))

    numbered = spark.createDataFrame(head[["n"]].assign(word=range(len(head)))[["word", "n"]], "word long, word_n long")
    counts = numbered.union(words.where(~often).select("hash", "n"))
    # every word is followed by another or by the end of its text, so a history's pairs add up to its count
    after = _with_word(pairs, counts, "word", len(head)).groupBy(F.col("history").alias("id"))
    after = after.agg(F.sum("n").alias("n"), F.sum("word_n").alias("follow"), F.sum((1 - factor) * F.col("n")).alias("left"))
    weight = F.log10(F.greatest(F.col("left") / F.col("n"), F.lit(1e-12)) * (total + 1) / (total + 1 - F.col("follow")))
    weighed = _stored(after.select("id", "n", weight.alias("weight")))
    common.weights = weighed.where(F.col("id").between(0, len(head) - 1)).toPandas().sort_values("id")["weight"].to_numpy(float)

    histories = weighed.select(F.col("id").alias("history"), F.col("n").alias("history_n"), "weight")
    gain = F.log10(factor * F.col("n") / F.col("history_n")) - F.col("weight") - F.log10(F.col("word_n") / (total + 1))

    def gains(pairs: DataFrame) -> DataFrame:
        known = _with_word(_with_word(pairs, counts, "word", len(head)), histories, "history", len(head))
        return known.select(_pair_key().alias("pair"), gain.alias("gain"))

    frequent = gains(pairs.where(F.col("n") >= _least_count(levels, FREQUENT_PAIRS))).toPandas()
    return Model(common, weighed, gains(pairs), frequent.sort_values("pair"))


#: What is added up for each text.
SUMS = ["n_tokens", "n_known", "base", "score"]


def score(docs: DataFrame, model: Model, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` of each whole text.

    ``score`` is the log10 probability of the text and its end; ``base_score`` that of a model of single words with
    0.1 added to each count.  Null texts count as empty.  One row per row of ``docs``.
    """
    spark = docs.sparkSession
    known = model.common
    frequent = model.frequent["pair"].to_numpy(np.int64), np.r_[model.frequent["gain"].to_numpy(float), 0.0]
    shared = spark.sparkContext.broadcast((known, *frequent))
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions")) + 1  # odd, so that both words of a pair count
    whole = known.total + ADDED * (known.kinds + 1)
    sums, words, others = range(3)  # kinds of rows: sums of texts, words, pairs

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Sums over what all tasks know, and for each part the items that a block of texts looks up there."""
        common, pairs, gains = shared.value
        size = len(common.hashes)
        base = np.r_[np.log10((common.counts + ADDED) / whole), 0.0]
        # each word of a text and its end is a history once, too
        alone = np.r_[np.log10(common.counts / (common.total + 1)) + common.weights, 0.0]
        for batch in _in_parts(batches):
            keys = batch["key"].to_numpy()
            now, before, owner = _pairs(list(batch["text"]), common)
            rare = (now < 0) | (now >= size)
            word = np.where(rare, size, now)
            pair = pair_keys(before, now)
            place = np.searchsorted(pairs, pair)
            place[np.r_[pairs, 0][place] != pair] = len(pairs)  # whose gain is 0
            total = lambda values: np.bincount(owner, values, minlength=len(keys)).astype(float)
            block, other = int(batch["row"].iloc[0]), place == len(pairs)
            found = np.stack([total(None), total(~rare), total(base[word]), total(alone[word] + gains[place])], axis=1)
            rows = [(block % parts, block, sums, keys.tobytes(), found.tobytes())]
            for kind, texts, items in ((words, owner[rare], now[rare]), (others, owner[other], pair[other])):
                part = items % parts
                order = np.argsort(part, kind="stable")
                ends = np.r_[np.cumsum(np.bincount(part, minlength=parts)), 0]
                for number in np.unique(part):
                    at = order[ends[number - 1] : ends[number]]
                    rows.append((int(number), block, kind, texts[at].astype(np.uint32).tobytes(), items[at].tobytes()))
            yield pd.DataFrame(rows, columns=["part", "block", "kind", "texts", "items"])

    def look_up(asked: pd.DataFrame, table: pd.DataFrame) -> pd.DataFrame:
        """The rows of ``asked`` with counts and weights in place of words and gains in place of pairs, 0 where there is none."""
        values = asked["items"].copy()
        for kind in (words, others):
            own = table[table["kind"] == kind].sort_values("item")
            columns = ["value", "weight"] if kind == words else ["value"]
            items, value = np.r_[own["item"].to_numpy(np.int64), 0], np.r_[own[columns].to_numpy(float), np.zeros((1, len(columns)))]
            mine = asked["kind"] == kind
            wanted = np.frombuffer(b"".join(asked["items"][mine]), np.int64)
            place = np.searchsorted(items[:-1], wanted)
            place[items[place] != wanted] = len(own)
            ends = np.cumsum(asked["items"][mine].map(len).to_numpy(np.int64) // 8)
            values[mine] = [v.tobytes() for v in np.split(value[place], ends[:-1])] if len(ends) else []
        return asked[["block", "kind", "texts"]].assign(items=values)

    def add_up(block: pd.DataFrame) -> pd.DataFrame:
        of = {kind: (b"".join(rows["texts"]), np.frombuffer(b"".join(rows["items"]))) for kind, rows in block.groupby("kind")}
        keys = np.frombuffer(of[sums][0], np.int64)
        found = of[sums][1].reshape(len(keys), 4).copy()
        for kind in of.keys() - {sums}:
            owner, value = np.frombuffer(of[kind][0], np.uint32), of[kind][1]
            total = lambda values: np.bincount(owner, values, minlength=len(keys))
            if kind == words:
                n, weight = value.reshape(-1, 2).T
                found[:, 1] += total(n > 0)
                found[:, 2] += total(np.log10((n + ADDED) / whole))
                value = np.log10(np.maximum(n, 1) / (known.total + 1)) + weight  # unseen words have the place of one
            found[:, 3] += total(value)
        return pd.DataFrame(found, columns=SUMS).assign(key=keys)

    key = F.xxhash64(utf8(text))
    texts = docs.select(key.alias("key"), utf8(text).alias("text"), F.monotonically_increasing_id().alias("row"))
    asked = texts.mapInPandas(read, "part int, block long, kind int, texts binary, items binary")
    table = model.words.select(F.lit(words).alias("kind"), F.col("id").alias("item"), F.col("n").cast("double").alias("value"), "weight")
    table = table.union(model.pairs.select(F.lit(others), "pair", "gain", F.lit(0.0))).withColumn("part", F.pmod("item", F.lit(parts)).cast("int"))
    answers = asked.groupBy("part").cogroup(table.groupBy("part")).applyInPandas(look_up, "block long, kind int, texts binary, items binary")
    each = answers.groupBy("block").applyInPandas(add_up, ", ".join(f"{c} double" for c in SUMS) + ", key long")
    each = each.groupBy(F.col("key").alias("_key")).agg(F.struct(*[F.max(c).alias(c) for c in SUMS]).alias("sums"))  # equal texts have equal sums
    return docs.select(*keep, key.alias("_key")).join(each, "_key").select(
        *keep, F.col("sums.n_tokens").cast("long").alias("n_tokens"), F.col("sums.n_known").cast("long").alias("n_known"),
        F.lit(known.total).cast("long").alias("train_tokens"), F.col("sums.base").alias("base_score"), F.col("sums.score").alias("score"),
    )
