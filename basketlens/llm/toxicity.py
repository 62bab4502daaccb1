"""Toxicity scores by a support vector machine over a subsequence string kernel.

The kernel compares words by their subsequences of three characters, where up to two other characters
may stand in between, each at a discount.  So an insult with letters left out or put in between still
resembles the insult.  Nyström's method expresses the kernel through a few hundred landmark words,
which makes the machine linear: it boils down to one weight per subsequence.

Training sentences carry only the label of their text, and an insult is a word or two among many.  So a
sentence is judged by its worst word: each word of a clean sentence is a clean example, and of a toxic
text those words are toxic examples that, or whose stems, occur in toxic texts far beyond chance.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.session import checkpoint, work_path

GAPS = ((0, 0), (0, 1), (1, 0), (1, 1), (0, 2), (2, 0))
DISCOUNT = 0.8
LANDMARKS = 384
#: Texts of either label that are drawn for training, and how many of their words become examples.
DRAWN = {1: 3000, 0: 9000}
TOXIC_WORDS, CLEAN_WORDS = 3000, 120_000
#: Longer words are read in windows of this length, each half over the one before.
LONGEST = 40
#: Words whose margins a task remembers, and new ones that it scores at a time.
KNOWN_WORDS, AT_ONCE = 100_000, 5000
MARKS = "xqkz*.-_1037"
#: Sentences end where lines do or after a stop.
SENTENCE = r"[.!?\n]+"
_SPACED = re.compile(r"(?<!\S)(?:\w[ .*_-]){2,}\w(?!\w)")
_RUN = re.compile(r"(.)\1{2,}", re.DOTALL)
_STRIP = ".,;:!?\"'()[]{}<>|#*$%&-_~/\\"


def words_of(text: str) -> list[str]:
    """Lower-cased words without punctuation around them, long ones in windows; letters spelled out one by one are joined too."""
    text = text.lower()
    found = [w.strip(_STRIP) for w in text.split()]
    found += [re.sub(r"[ .*_-]", "", m) for m in _SPACED.findall(text)]
    if any(len(w) > LONGEST for w in found):
        half = LONGEST // 2
        found = [w[i : i + LONGEST] for w in found for i in range(0, max(1, len(w) - half), half)]
    return found


def _features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all subsequences: number of the word, code, and discount, scaled so that each word has length one."""
    words = [_RUN.sub(r"\1\1", w) for w in words]
    joined = "".join(f"\x02{w}\x03" for w in words)
    points = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    owner = np.repeat(np.arange(len(words)), lengths)
    found = []
    for first, second in GAPS:
        reach = first + second + 2
        n = len(points) - reach
        if n > 0:
            at = np.flatnonzero(owner[:n] == owner[reach:])
            codes = points[at] << np.uint64(42) | points[at + first + 1] << np.uint64(21) | points[at + reach]
            found.append((owner[at], codes, np.full(len(at), DISCOUNT ** (first + second))))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0)
    owners, codes, values = map(np.concatenate, zip(*found))
    norm = np.sqrt(np.bincount(owners, values**2, minlength=len(words)))
    return owners, codes, values / norm[owners]


@dataclass
class Machine:
    """Sorted codes of subsequences with their weights, and what turns margins into probabilities."""

    codes: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 4.0
    middle: float = 0.0
    seen: dict[str, float] = field(default_factory=dict, repr=False)

    def margins(self, words: list[str]) -> np.ndarray:
        """Signed distance of each word; positive is toxic."""
        owners, codes, values = _features(words)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        hit = self.codes[at] == codes
        return np.bincount(owners[hit], values[hit] * self.weights[at[hit]], minlength=len(words)) + self.bias

    def worst(self, texts: list[str]) -> np.ndarray:
        """Margin of the worst word of each text; without words that of an empty word."""
        out = []
        for start in range(0, len(texts), 200):  # lists of words take much more room than texts
            split = [words_of(t) for t in texts[start : start + 200]]
            if len(self.seen) > KNOWN_WORDS:
                self.seen.clear()
            new = list({w for words in split for w in words if w not in self.seen} | ({""} - self.seen.keys()))
            for at in range(0, len(new), AT_ONCE):
                part = new[at : at + AT_ONCE]
                self.seen.update(zip(part, self.margins(part).tolist()))
            out += [max(map(self.seen.__getitem__, words), default=self.seen[""]) for words in split]
        return np.array(out, float)


def _variants(words: list[str], random: np.random.Generator) -> list[str]:
    """Disguises of insults: a foreign character put in at any place, or marks between all letters."""
    longer = [w for w in words if len(w) > 3]
    put_in = [w[:i] + MARKS[random.integers(len(MARKS))] + w[i:] for w in longer for i in range(1, len(w))]
    return [put_in[i] for i in random.permutation(len(put_in))[:TOXIC_WORDS]] + ["-".join(w) for w in longer]


def _svm(x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Linear machine with squared hinge loss, by Newton steps over the examples inside the margin."""
    w = np.zeros(x.shape[1])
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-3  # the bias is hardly held back
    for _ in range(50):
        inside = y * (x @ w) < 1
        part, weight = x[inside], cost[inside]
        new = np.linalg.solve(ridge + (part * weight[:, None]).T @ part, part.T @ (weight * y[inside]))
        if np.abs(new - w).max() < 1e-6:
            break
        w = new
    return w


def _fit(toxic: list[str], clean: list[str], seed: int = 7) -> Machine:
    random = np.random.default_rng(seed)
    draw = lambda words, n: [words[i] for i in random.permutation(len(words))[:n]]
    marks = draw(toxic, LANDMARKS * 2 // 3) + draw(clean, LANDMARKS // 3)
    plain, toxic = len(toxic), toxic + _variants(toxic, random)
    owners, codes, values = _features(marks)
    known = np.unique(codes)
    table = np.zeros((len(known), len(marks)))
    np.add.at(table, (np.searchsorted(known, codes), owners), values)
    size, axes = np.linalg.eigh(table.T @ table)
    good = size > 1e-6 * size.max()
    table = table @ (axes[:, good] / np.sqrt(size[good]))  # subsequences to Nyström's features

    def embed(words: list[str]) -> np.ndarray:
        out = np.zeros((len(words), table.shape[1] + 1), np.float32)
        for start in range(0, len(words), 2000):
            owner, code, value = _features(words[start : start + 2000])
            at = np.minimum(np.searchsorted(known, code), len(known) - 1)
            hit = known[at] == code
            dense = np.zeros((min(2000, len(words) - start), len(known)), np.float32)
            np.add.at(dense, (owner[hit], at[hit]), value[hit])
            out[start : start + 2000, :-1] = dense @ table.astype(np.float32)
        out[:, -1] = 1
        return out

    bad, good_words = embed(toxic), ["", *draw(clean, 10_000)]
    for _ in range(5):
        x = np.r_[bad, embed(good_words)].astype(np.float64)
        y = np.r_[np.ones(len(bad)), -np.ones(len(good_words))]
        cost = np.full(len(y), 20.0)
        cost[:plain] *= 30  # an insult counts more than its disguises
        cost[len(bad)] *= 30  # the empty word stands for all that resembles no example
        w = _svm(x, y, cost)
        machine = Machine(known, table @ w[:-1], float(w[-1]))
        # clean words that come too near join the examples
        close = np.concatenate([machine.margins(clean[i : i + 50_000]) for i in range(0, len(clean), 50_000)])
        good_words = ["", *({*good_words, *(clean[i] for i in np.flatnonzero(close > -0.7))} - {""})]
    return machine


def _evidence(base: float) -> Column:
    """How unlikely it is by chance that ``bad`` of ``bad + good`` uses are in toxic texts, as a natural logarithm."""
    n, bad = F.col("bad") + F.col("good"), F.col("bad")
    share = bad / n
    rest = F.when(share < 1, (n - bad) * F.log((1 - share) / (1 - base))).otherwise(0.0)
    return F.when(share > 0.9, bad * F.log(share / base) + rest).otherwise(0.0)


def train(labelled: DataFrame, text: str = "text", label: str = "toxic", doc_id: str = "doc_id", texts: DataFrame | None = None) -> Machine:
    """Fit on labelled texts (label 1 or 0): all, or about 3,000 toxic and 9,000 clean ones drawn by hash.

    The texts stand in ``labelled``, or under the same ``doc_id`` in ``texts``, of which only those drawn are
    then read.  Rows with a null text or label are left out.  Counts of words are made in Spark; the driver
    gets the up to 3,000 words that tell toxic texts best, and up to 120,000 clean ones.  An empty table gives
    a machine that calls every text clean; with texts of one label only, there is nothing to learn.
    """
    own = [F.col(doc_id).alias("id"), F.col(label).cast("int").alias("toxic")]
    rows = labelled.select(*own, *([] if texts is not None else [F.col(text).alias("text")])).dropna(subset=["toxic", *([] if texts is not None else ["text"])])
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if not sizes:
        return Machine(np.zeros(1, np.uint64), np.zeros(1), bias=-1.0)
    if not sizes.get(1) or not sizes.get(0):
        raise ValueError("training needs texts of both labels")
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / (1 << 20)
    share = F.when(F.col("toxic") == 1, DRAWN[1] / sizes[1]).otherwise(DRAWN[0] / sizes[0])
    drawn = rows.where(place < share)
    if texts is not None:  # the few drawn rows go to the texts, not the texts to them
        drawn = texts.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).dropna(subset="text").join(F.broadcast(drawn), "id")
    drawn = checkpoint(drawn.select("id", "text", "toxic"))

    @F.pandas_udf("array<string>")
    def pairs(sentences: pd.Series) -> pd.Series:
        split = ([words_of(s) for s in part] for part in sentences)
        return pd.Series([sorted({f"{before} {w}" for words in part for before, w in zip(["", *words], words) if w}) for part in split])

    n = {r["toxic"]: r["count"] for r in drawn.groupBy("toxic").count().collect()}
    # what stands after the same word counts once, so sentences that copies share don't add up
    uses = drawn.select("toxic", F.explode(pairs(F.split("text", SENTENCE))).alias("pair")).distinct()
    counts = uses.groupBy(F.substring_index("pair", " ", -1).alias("word")).agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    counts = checkpoint(counts)
    total = counts.agg(F.sum("bad"), F.sum("good"), F.count("*")).first()
    base = total[0] / max(1, total[0] + total[1])
    telling = counts.where("bad > 0 and good = 0").withColumn("strength", _evidence(base))
    for letters in (4, 5):  # words of one stem vouch for each other
        stem = F.substring("word", 1, letters)
        stems = counts.where(F.length("word") >= letters).groupBy(stem.alias(f"stem{letters}")).agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        stems = stems.select(f"stem{letters}", _evidence(base).alias("of_stem")).where(F.col("of_stem") > np.log(total[2] + 1))
        telling = telling.join(stems, stem == F.col(f"stem{letters}"), "left")
        telling = telling.select("word", F.greatest("strength", "of_stem").alias("strength"))
    telling = telling.where(F.col("strength") > np.log(total[2] + 1)).orderBy(F.desc("strength"), "word").limit(TOXIC_WORDS).toPandas()["word"].tolist()
    chance = (F.pmod(F.xxhash64("word"), F.lit(1 << 30)) + 1) / ((1 << 30) + 1)  # frequent words come first, but not alone
    clean = counts.where("good > 0").orderBy(-F.log(chance) / F.col("good"), "word").limit(CLEAN_WORDS).select("word").toPandas()["word"].tolist()
    machine = _fit(telling or ["\x01"], clean or [""])
    weighed = score(drawn.select("id", "text", "toxic"), machine, doc_id="id", keep=("toxic",)).select("margin", "toxic").toPandas()
    margins, labels = weighed["margin"].to_numpy(), weighed["toxic"].to_numpy()
    # the cut that errs least on the drawn texts, halfway between the margins on either side
    order = np.argsort(margins)
    share_bad = np.where(labels[order] == 1, 1 / max(1, n[1]) * sizes[1], 0.0)
    share_good = np.where(labels[order] == 0, 1 / max(1, n[0]) * sizes[0], 0.0)
    errors = np.r_[0, np.cumsum(share_bad)] + np.r_[share_good.sum(), share_good.sum() - np.cumsum(share_good)]
    best = np.flatnonzero(errors <= errors.min() + 1e-9)
    edges = np.r_[margins[order][0] - 1, margins[order], margins[order][-1] + 1]
    cut = max(best, key=lambda i: edges[i + 1] - edges[i])
    machine.middle = float((edges[cut] + edges[cut + 1]) / 2)
    machine.seen.clear()
    return machine


def score(docs: DataFrame, machine: Machine, text: str = "text", doc_id: str = "doc_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``margin`` and ``score`` (0 to 1) of each whole text, one row per row, and the columns in ``keep``.

    Null and empty texts are scored as one empty word, which is clean.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    @F.pandas_udf("double")
    def margin(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.worst(list(texts)))

    slope, middle = F.lit(machine.slope), F.lit(machine.middle)
    found = docs.select(F.col(doc_id).alias("doc_id"), *keep, margin(F.coalesce(text, F.lit(""))).alias("margin"))
    return found.withColumn("score", 1 / (1 + F.exp(-slope * (F.col("margin") - middle))))


def drop_toxic(docs: DataFrame, machine: Machine, text: str = "text") -> DataFrame:
    """``docs`` without the rows that score 0.5 or more; null texts stay.

    The hashes of toxic texts are written first, so that whole rows never wait beside the Python workers.
    """
    spark = docs.sparkSession
    path = work_path(spark, "toxic_texts")
    hashes = lambda column: [F.xxhash64(column).alias("_toxic_a"), F.hash(column).alias("_toxic_b")]
    scored = score(docs.select(F.lit(None).alias("none"), F.col(text).alias("text")), machine, doc_id="none", keep=("text",))
    scored.where("score >= 0.5").select(*hashes("text")).distinct().write.parquet(path)
    toxic = spark.read.parquet(path)
    ours = [a == toxic[b] for a, b in zip((F.xxhash64(docs[text]), F.hash(docs[text])), toxic.columns)]
    return docs.join(toxic, ours[0] & ours[1], "left_anti")
