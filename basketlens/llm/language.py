"""Language identification by character n-gram models with interpolated Kneser-Ney smoothing.

One model per language gives each letter a probability after the three characters before it.  A text
gets the language whose model needs the fewest bits per letter.  All models share sorted arrays of
n-gram codes, one per order, with a column of numbers for each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = 4
DISCOUNT = 0.75
#: About how many documents of each language models are fitted on, and scores calibrated on.
FITTED, CALIBRATED = 400, 200
UNKNOWN = "und"
#: Characters that are handled at once.
CHUNK = 1 << 21


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _grams(text: str) -> np.ndarray:
    """Codes of the n-grams that end at each letter, and at the space after each word.

    A code holds 16 bits per character, the last one lowest.  Letters are lower-cased; whatever
    stands between words counts as one space.
    """
    points = np.frombuffer(f"   {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    letter = _is_letter()[points]
    if not letter.any():
        return np.zeros(0, np.uint64)
    points = np.where(letter, points & 0xFFFF, 32)
    points = np.r_[32, 32, points[letter | np.r_[False, letter[:-1]]]].astype(np.uint64)
    points = np.r_[np.uint64(32), points]
    total = points[ORDER - 1 :].copy()
    for back in range(1, ORDER):
        total |= points[ORDER - 1 - back : len(points) - back] << np.uint64(16 * back)
    return total


def _look_up(codes: np.ndarray, rows: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(codes, wanted), len(codes) - 1)
    return np.where((codes[at] == wanted)[:, None], rows[at], missing)


@dataclass
class Models:
    """Models of several languages; the lists go by order, from one character on."""

    languages: list[str]
    #: Sorted n-gram codes, and the discounted share of each among what follows its history.
    grams: list[np.ndarray]
    shares: list[np.ndarray]
    #: Sorted codes of histories, and the weight that each leaves to the next lower order.
    histories: list[np.ndarray]
    weights: list[np.ndarray]
    #: Turns differences of bits per letter into probabilities.
    sharpness: float = 10.0
    #: Bits per letter that hardly any text of a language exceeds.
    most_bits: tuple[float, ...] = ()

    def chances(self, grams: np.ndarray) -> np.ndarray:
        """Probability of the last character of each n-gram after the others, by language."""
        found = np.full((len(grams), len(self.languages)), 1 / 0x10000)
        for order in range(1, ORDER + 1):
            own = grams & np.uint64((1 << 16 * order) - 1)
            weight = _look_up(self.histories[order - 1], self.weights[order - 1], own >> np.uint64(16), 1.0)
            found = _look_up(self.grams[order - 1], self.shares[order - 1], own, 0.0) + weight * found
        return found

    def bits(self, texts: list[str]) -> np.ndarray:
        """Bits per letter that each language's model needs for each text; infinite without letters."""
        out = np.full((len(texts), len(self.languages)), np.inf)
        held: list[tuple[int, np.ndarray]] = []

        def flush() -> None:
            different, at = np.unique(np.concatenate([g for _, g in held]), return_inverse=True)
            needed = -np.log2(self.chances(different))
            ends = np.cumsum([len(g) for _, g in held])
            for (i, grams), end in zip(held, ends):
                part = np.bincount(at[end - len(grams) : end], minlength=1) if len(grams) > len(different) else None
                rows = part @ needed[: len(part)] if part is not None else needed[at[end - len(grams) : end]].sum(axis=0)
                totals[i] = totals.get(i, 0) + rows
                counts[i] = counts.get(i, 0) + len(grams)
            held.clear()

        totals: dict[int, np.ndarray] = {}
        counts: dict[int, int] = {}
        for i, text in enumerate(texts):
            grams = _grams(text)
            for start in range(0, len(grams), CHUNK):
                held.append((i, grams[start : start + CHUNK]))
                if sum(len(g) for _, g in held) >= CHUNK:
                    flush()
        if held:
            flush()
        for i, total in totals.items():
            out[i] = total / counts[i]
        return out


def _fit(counts: pd.DataFrame) -> Models:
    """Models from the counts of n-grams of the highest order: ``lang``, ``gram``, ``n``."""
    languages = sorted(counts["lang"].unique())
    found: list[list[tuple[np.ndarray, ...]]] = [[] for _ in range(ORDER)]
    for language in languages:
        own = counts[counts["lang"] == language]
        grams, times = own["gram"].to_numpy(np.int64).view(np.uint64), own["n"].to_numpy(np.float64)
        for order in range(ORDER, 0, -1):
            # counts of the highest order; below it, how many different characters stand before
            past, at = np.unique(grams >> np.uint64(16), return_inverse=True)
            total, kinds = np.bincount(at, times), np.bincount(at)
            found[order - 1].append((grams, np.maximum(times - DISCOUNT, 0) / total[at], past, DISCOUNT * kinds / total))
            grams, times = np.unique(grams & np.uint64((1 << 16 * (order - 1)) - 1), return_counts=True)
            times = times.astype(np.float64)

    def merged(order: int, keys: int, missing: float) -> tuple[np.ndarray, np.ndarray]:
        codes = np.unique(np.concatenate([x[keys] for x in found[order]]))
        rows = np.full((len(codes), len(languages)), missing)
        for i, x in enumerate(found[order]):
            rows[np.searchsorted(codes, x[keys]), i] = x[keys + 1]
        return codes, rows

    shares, histories = ([merged(k, keys, missing) for k in range(ORDER)] for keys, missing in ((0, 0.0), (2, 1.0)))
    return Models(languages, *([x[i] for x in lists] for lists in (shares, histories) for i in (0, 1)))


def _calibrate(models: Models, bits: np.ndarray, truth: np.ndarray) -> None:
    if not len(truth):
        models.most_bits = (np.inf,) * len(models.languages)
        return
    behind = bits - bits.min(axis=1, keepdims=True)

    def loss(sharpness: float) -> float:
        chance = np.exp2(-sharpness * behind)
        return -np.log(chance[np.arange(len(truth)), truth] / chance.sum(axis=1) + 1e-4).sum()

    models.sharpness = min((0.5 * 1.5**i for i in range(12)), key=loss)
    own = [bits[truth == i, i] for i in range(len(models.languages))]
    models.most_bits = tuple(np.quantile(x, 0.99) + 3 * x.std() if len(x) else np.inf for x in own)


def train(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> Models:
    """Fit models on about 400 documents of each language (two thirds of a smaller one), and calibrate them on about 200 others.

    The documents are drawn by a hash of doc_id; rows without language, text or doc_id are left out.
    Where none is left, the models know no language, and every text is ``und``.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    sizes = rows.groupBy("lang").count().withColumnRenamed("lang", "of")
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / (1 << 20) * F.col("count")
    rows = rows.join(F.broadcast(sizes), F.col("lang") == F.col("of")).withColumn("place", place)
    fitted = F.least(F.lit(FITTED), F.col("count") * 2 / 3)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, texts in batch.groupby("lang")["text"]:
                for t in texts:
                    grams, n = np.unique(_grams(t), return_counts=True)
                    yield pd.DataFrame({"lang": language, "gram": grams.view(np.int64), "n": n})

    drawn = rows.where(F.col("place") < fitted).select("lang", "text")
    counts = drawn.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    if counts.empty:
        return Models([], [], [], [], [])
    models = _fit(counts)
    others = rows.where((F.col("place") >= fitted) & (F.col("place") < fitted + CALIBRATED)).select("lang", "text")
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"lang": batch["lang"], "bits": list(shared.value.bits(list(batch["text"])))})

    weighed = others.mapInPandas(weigh, "lang string, bits array<double>").toPandas()
    weighed = weighed[weighed["lang"].isin(models.languages) & np.array([np.isfinite(b).all() for b in weighed["bits"]], bool)]
    bits = np.array(list(weighed["bits"])).reshape(-1, len(models.languages))
    _calibrate(models, bits, np.array([models.languages.index(x) for x in weighed["lang"]], int))
    return models


def identify(docs: DataFrame, models: Models, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Language of each whole text: ``doc_id``, ``lang_pred``, ``score``, ``bits``, ``accepted``.

    ``score`` is the calibrated probability of ``lang_pred`` among the known languages, ``bits`` what its
    model needs per letter.  ``accepted`` is false where that is more than texts of the language need:
    the text is probably in none of the known ones.  Null texts and texts without letters get ``und``,
    score 0, null bits, and aren't accepted.  One row per row of ``docs``.
    """
    if not models.languages:
        nothing = {"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "bits": F.lit(None).cast("double"), "accepted": F.lit(False)}
        return docs.select(F.col(doc_id).cast("long").alias("doc_id"), *[c.alias(name) for name, c in nothing.items()])
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        names, most = np.array([*known.languages, UNKNOWN], object), np.array([*known.most_bits, -np.inf])
        for batch in batches:
            bits = known.bits(list(batch["text"]))
            best, least = bits.argmin(axis=1), bits.min(axis=1)
            letters = np.isfinite(least)
            best[~letters] = len(known.languages)
            behind = np.where(letters[:, None], bits - np.where(letters, least, 0)[:, None], np.inf)
            score = np.where(letters, 1 / np.maximum(np.exp2(-known.sharpness * behind).sum(axis=1), 1), 0.0)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": names[best], "score": score, "bits": np.where(letters, least, np.nan), "accepted": letters & (least <= most[best])})

    own = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    found = own.mapInPandas(run, "doc_id long, lang_pred string, score double, bits double, accepted boolean")
    return found.withColumn("bits", F.nanvl("bits", F.lit(None).cast("double")))
