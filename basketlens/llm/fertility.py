"""Quality rules from how well a public tokenizer's vocabulary fits a text.

Clean text of a language takes about the same number of characters per token everywhere, hardly
any bytes that the vocabulary can only spell one by one, and a varied choice of tokens.  Junk,
wrong encodings and endless repetition fall outside these bands.  The bands are taken for each
language from all documents, so a language that the vocabulary covers badly isn't punished.

Words are tokenized one at a time, each distinct word of a batch once; white space isn't counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.words import codes, utf8
from basketlens.session import checkpoint

SYMBOLS = b"#*$%&|<>"
MEASURES = ("chars_per_token", "byte_share", "token_evenness")
#: Distance from the middle half of a language's documents, in widths of that half.
BAND_WIDTHS = 2.5
#: Least width, so that languages whose documents hardly differ don't reject small deviations.
LEAST_WIDTH = {"chars_per_token": 0.02, "byte_share": 0.02, "token_evenness": 0.03}
COLUMNS = "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_tokens long, chars_per_token double, byte_share double, token_evenness double"


@lru_cache(maxsize=2)
def _tokenizer(model: bytes):
    import sentencepiece

    found = sentencepiece.SentencePieceProcessor(model_proto=model)
    return found, np.array([found.is_byte(i) for i in range(found.vocab_size())])


def _repeated(words: np.ndarray, doc: np.ndarray, n_docs: int) -> np.ndarray:
    """Words of each document in 3-word windows that occur at least twice in it."""
    order = np.flatnonzero(doc[:-2] == doc[2:])
    if not len(order):
        return np.zeros(n_docs, np.int64)
    factor = np.uint64(0x9E3779B97F4A7C15)
    window = ((words[:-2] * factor + words[1:-1]) * factor + words[2:]) * factor + doc[2:].astype(np.uint64)
    window = (window ^ window >> np.uint64(29)) * factor
    order = order[np.argsort(window[order])]
    same = np.r_[False, window[order[1:]] == window[order[:-1]], False]
    starts = order[same[1:] | same[:-1]]
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[starts + shift] = True
    return np.bincount(doc[covered], minlength=n_docs)


def _measure(texts: list[bytes], model: bytes) -> dict[str, np.ndarray]:
    split = [t.split() for t in texts]
    n_words = np.fromiter(map(len, split), np.int64, len(split))
    doc = np.repeat(np.arange(len(split)), n_words)
    lines = [[x for x in t.split(b"\n") if x.strip()] for t in texts]
    out = {
        "n_words": n_words,
        "word_chars": np.array([len(b"".join(w).decode("utf-8", "replace")) for w in split], np.int64),
        "n_symbols": np.array([len(t) - len(t.translate(None, SYMBOLS)) for t in texts], np.int64),
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], np.int64),
    }
    number: dict[bytes, int] = {}
    at = np.fromiter((number.setdefault(w, len(number)) for w in chain.from_iterable(split)), np.int64, len(doc))
    out["n_repeat_words"] = _repeated(codes(list(number))[at] if number else at.astype(np.uint64), doc, len(texts))

    tokenizer, is_byte = _tokenizer(model)
    pieces = tokenizer.encode([w.decode("utf-8", "replace") for w in number], num_threads=1)
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    flat = np.fromiter(chain.from_iterable(pieces), np.int64, lengths.sum())
    firsts = np.cumsum(lengths) - lengths
    per_word = lengths[at]
    within = np.arange(per_word.sum()) - np.repeat(np.cumsum(per_word) - per_word, per_word)
    tokens, owner = flat[np.repeat(firsts[at], per_word) + within], np.repeat(doc, per_word)
    n_tokens = np.bincount(owner, minlength=len(texts))
    pairs, times = np.unique(owner * len(is_byte) + tokens, return_counts=True)
    total = np.maximum(n_tokens, 1)
    surprise = np.bincount(pairs // len(is_byte), times * np.log2(times), minlength=len(texts)) / total
    out["n_tokens"] = n_tokens
    out["chars_per_token"] = out["word_chars"] / total
    out["byte_share"] = np.bincount(owner, is_byte[tokens], minlength=len(texts)) / total
    # entropy of the tokens, as a share of what as many different tokens would have
    out["token_evenness"] = np.where(n_tokens > 1, (np.log2(total) - surprise) / np.maximum(np.log2(total), 1e-9), 0.0)
    return out


def _batches(texts: list[bytes], most: int = 1 << 24) -> Iterator[slice]:
    """Runs of texts of about ``most`` bytes."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= most:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    yield slice(start, len(texts))


def measure(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Counts of each whole text and its tokenizer measures, one row per row of ``docs``.

    Null texts count as empty: zero everywhere.  ``tokenizer_file`` is a sentencepiece model with
    byte fallback on the driver's disk; its contents (under a megabyte) go along with the tasks.
    """
    with open(tokenizer_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = list(batch["text"])
            for part in _batches(texts):
                if texts[part]:
                    yield batch[["doc_id", "lang"]].iloc[part].reset_index(drop=True).assign(**_measure(texts[part], model.value))

    own = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(lang).cast("string").alias("lang"), utf8(text).alias("text"))
    return own.mapInPandas(run, COLUMNS)


def quality_verdicts(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", widths: float = BAND_WIDTHS) -> DataFrame:
    """``measure`` with ``base_failed`` and ``kept``.

    A text fails the base rules with fewer than 50 words, or when more than half of its words stand
    in repeated 3-word windows.  Any other text is kept if its three tokenizer measures lie within
    ``widths`` widths of the middle half of all such texts of its language (null is a language).
    Measures of short texts scatter more, so their bands are wider by the root of how much
    shorter than the language's median they are.
    """
    rows = checkpoint(measure(docs, tokenizer_file, doc_id, text, lang))
    rows = rows.withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    quarters = [F.percentile_approx(m, [0.25, 0.75], 1000).alias(f"q_{m}") for m in MEASURES]
    middle = F.percentile_approx("n_tokens", 0.5, 1000).alias("q_tokens")
    bands = rows.where(~F.col("base_failed")).groupBy(F.col("lang").alias("of")).agg(middle, *quarters)
    scatter = F.greatest(F.lit(1.0), F.sqrt(F.col("q_tokens") / F.greatest("n_tokens", F.lit(1))))
    inside = F.lit(True)
    for m in MEASURES:
        low, high = F.col(f"q_{m}")[0], F.col(f"q_{m}")[1]
        room = widths * scatter * F.greatest(high - low, F.lit(LEAST_WIDTH[m]))
        inside = inside & F.col(m).between(low - room, high + room)
    joined = rows.join(bands, F.col("lang").eqNullSafe(F.col("of")), "left")
    return joined.select(rows["*"], (~F.col("base_failed") & F.coalesce(inside, F.lit(True))).alias("kept"))
