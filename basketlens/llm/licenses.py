"""Find licence notices and name their families.

A logistic regression for each family tells from words and word pairs whether a stretch of a paragraph holds one
of its notices.  It is trained on the notices below, whole and in disguises, alone and side by side, against text
of the corpus.  From which probability on a family is named is calibrated on families left out of training, which
stand for unknown licences.  A prediction counts only if the stretch also holds most of the word pairs of one of the family's
notices, and not only those that another notice there accounts for.  Paragraphs end at lines without words, so
notices may be wrapped and stand in comments.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.words import codes

#: Licence families and the usual wordings of their notices.
NOTICES = {
    "AGPL-3.0": ["licensed under the GNU Affero General Public License, version 3", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "Apache-1.1": ["Licensed under the Apache License, Version 1.1", "The Apache Software License, Version 1.1"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", "released under the BSD License"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0-1.0": ["Licensed under CC0 1.0", "dedicated to the public domain under the Creative Commons CC0 1.0 Universal Public Domain Dedication"],
    "EPL-2.0": ["licensed under the Eclipse Public License, version 2.0", "subject to the terms of the Eclipse Public License, v. 2.0"],
    "GPL-2.0": ["licensed under the GNU General Public License, version 2", "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"],
    "GPL-3.0": ["licensed under the GNU General Public License, version 3", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "released under the ISC License"],
    "LGPL-2.1": ["licensed under the GNU Lesser General Public License, version 2.1", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License"],
    "LGPL-3.0": ["licensed under the GNU Lesser General Public License, version 3", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "MIT": ["Released under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "MPL-2.0": ["subject to the terms of the Mozilla Public License, v. 2.0", "licensed under the Mozilla Public License, version 2.0"],
}
#: Identifiers of the families in tags such as ``SPDX-License-Identifier: MIT``.
TAGS = {
    "BSD": ["BSD-2-Clause", "BSD-3-Clause"],
    **{family: [family, f"{family}-only", f"{family}-or-later"] for family in NOTICES if "GPL" in family},
}
TAG = "spdx-license-identifier"
#: What licences are called.  A notice with such a word is confirmed only by it, not by the words around it alone.
_NAMES = {"affero", "apache", "bsd", "cc0", "eclipse", "isc", "lesser", "mit", "mozilla"}
#: Longer paragraphs are judged in windows of so many words that overlap by half, which no notice exceeds.
WINDOW = 60
#: Share of a notice's word pairs that confirms a prediction, and paragraphs drawn for counterexamples.
CONFIRMED, DRAWN = 0.7, 4000
#: Calibration: parts in which families are left out, and how many needless comparisons a lost notice is worth.
FOLDS, LOST = 4, 5
_WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")

#: Marks of comments that are words, and hyphens at which a line was wrapped.
_MARK = re.compile(r"^[^\w\n]*(?:dnl|rem)\b", re.MULTILINE)
_WRAPPED = re.compile(r"(?<=\w)-[ \t\r]*\n[^\w\n]*(?=\w)")
#: Tags with several identifiers, and what joins these.
_TAGGED = re.compile(rf"{TAG}:[^\n]*")
_JOINED = re.compile(r"\s(?:and|or)\s")


def _paragraphs(text: str) -> Iterator[list[str]]:
    """The words of each paragraph."""
    words: list[str] = []
    text = _TAGGED.sub(lambda tag: _JOINED.sub(f" {TAG} ", tag[0]), text.lower())
    for line in _WRAPPED.sub("-", _MARK.sub("", text)).split("\n"):
        if found := _WORD.findall(line):
            words += found
        elif words:
            yield words
            words = []
    if words:
        yield words


def _features(stretches: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of words and word pairs, and the stretch of each."""
    owner = np.repeat(np.arange(len(stretches)), [len(w) for w in stretches])
    words = codes([x.encode() for w in stretches for x in w])
    pair = owner[1:] == owner[:-1]
    pairs = words[:-1][pair] * np.uint64(3) + words[1:][pair]
    return np.r_[words, pairs], np.r_[owner, owner[1:][pair]]


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _known(features: np.ndarray, stretches: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``features`` of what the stretches hold of them, and the stretch of each."""
    found, owner = _features(stretches)
    place = np.minimum(np.searchsorted(features, found), len(features) - 1)
    held = features[place] == found
    return place[held], owner[held]


@dataclass
class Classifier:
    features: np.ndarray  # codes of the words and word pairs of all notices, sorted; others tell nothing
    weights: np.ndarray  # features by families
    bias: np.ndarray
    least: float  # probability from which a family is named

    def sums(self, stretches: list[list[str]]) -> np.ndarray:
        """Summed weights of each stretch: a notice counts as much among other words as alone."""
        place, owner = _known(self.features, stretches)
        return np.stack([np.bincount(owner, w, minlength=len(stretches)) for w in self.weights[place].T], axis=1)

    def chances(self, sums: np.ndarray) -> np.ndarray:
        """Probability of each family, whichever others there are."""
        return _logistic(sums + self.bias)

    def windows(self, text: str, most: int = 2000) -> Iterator[tuple[list[str], np.ndarray]]:
        """Probabilities for windows in which some family is named, after their words and as many around as make cut notices whole."""
        half = WINDOW // 2
        starts = [(words, at) for words in _paragraphs(text) for at in range(0, len(words), half)]
        for first in range(0, len(starts), most):
            part = starts[first : first + most + 1]
            # each half is summed up once for both of its windows, with the pair that leads on to the next half
            sums = self.sums([words[at : at + half + 1] for words, at in part])
            on = np.flatnonzero([at + half < len(words) for words, at in part[:most]])
            both = sums[:most].copy()
            both[on] += sums[on + 1]
            chances = self.chances(both)
            for i in np.flatnonzero(chances.max(axis=1) >= self.least):
                words, at = part[i]
                yield words[max(0, at - half) : at + WINDOW + half], chances[i]


def train(docs: DataFrame, text: str = "text", seed: int = 11) -> Classifier:
    """Fit on disguised notices and on stretches of up to 4,000 paragraphs of the corpus that hold no notice.

    The paragraphs are drawn by hash from about 8,000 documents, wherever in them they stand; the model is small and
    fitted on the driver.
    """
    every = 1 + docs.count() // (2 * DRAWN)
    drawn = docs.where(F.pmod(F.xxhash64(text), F.lit(every)) == 0)
    parts = drawn.select(F.explode(F.split(text, r"\n[^\w\n]*\n")).alias("part")).where(F.length("part") >= 20)
    start = F.pmod(F.xxhash64("part"), F.greatest(F.length("part") - 2000, F.lit(0)) + 1).cast("int") + 1
    parts = parts.select(F.substring("part", start, F.lit(2000)).alias("part")).distinct()
    return fit(parts.orderBy(F.xxhash64("part"), "part").limit(DRAWN).toPandas()["part"].tolist(), seed)


def _weights(held: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression of each column of ``y``, by Adam over all examples."""
    weights, slopes, squares = np.zeros((3, held.shape[1], y.shape[1]), np.float32)
    for step in range(1, 401):
        slope = held.T @ (_logistic(held @ weights) - y) + 0.1 * weights
        slopes += 0.1 * (slope - slopes)
        squares += 0.01 * (slope**2 - squares)
        weights -= 0.05 * slopes / (1 - 0.9**step) / (np.sqrt(squares / (1 - 0.99**step)) + 1e-6)
    return weights


def _calibrated(held: np.ndarray, y: np.ndarray) -> float:
    """The probability from which naming a family costs least, by examples and families that weren't learned from."""
    known, unknown = [], []
    families, rows = np.arange(y.shape[1]) % FOLDS, np.arange(len(y)) % FOLDS
    for fold in range(FOLDS):
        here, strange = families != fold, y[:, families == fold].any(axis=1)
        learned = ~strange & (rows != fold)
        chances = _logistic(held @ _weights(held[learned], y[learned][:, here]))
        own = y[:, here] > 0
        known.append(np.where(own, chances, 1).min(axis=1)[~strange & ~learned & own.any(axis=1)])
        unknown.append(chances.max(axis=1)[~own.any(axis=1) & ~learned])
    known, unknown = np.sort(np.concatenate(known)), np.sort(np.concatenate(unknown))
    cuts = np.linspace(0.01, 0.99, 99)
    cost = LOST * known.searchsorted(cuts) + len(unknown) - unknown.searchsorted(cuts)
    return float(cuts[cost.argmin()])


def fit(texts: list[str], seed: int = 11) -> Classifier:
    """Fit on disguised notices, and as counterexamples on those of the texts that hold none."""
    random = np.random.default_rng(seed)
    plain = [w for text in texts for w in _paragraphs(text) if not any(_likeness(w, f) >= 0.5 for f in NOTICES)]
    others = [w[at : at + size] for w in plain for at, size in [(0, WINDOW // 3), (WINDOW // 3, WINDOW)] if w[at:]]
    others = [others[i] for i in random.permutation(len(others))[:DRAWN]] or [["nothing", "here"]]

    def filled(notices: list[list[str]], size: int) -> list[str]:
        """The notices among words of other texts, ``size`` words or more in all."""
        parts, left = list(notices), size - sum(map(len, notices))
        while left > 0:
            line = others[random.integers(len(others))][:left]
            parts.insert(random.integers(len(parts) + 1), line)
            left -= len(line)
        return [word for part in parts for word in part]

    stretches = others + [filled([], WINDOW) for _ in range(DRAWN // 2)]
    labels = [[] for _ in stretches]
    wordings = [(i, words) for i, family in enumerate(NOTICES) for words in _wordings(family)]
    for i, words in wordings * 120:
        held = [(i, words)]
        if random.random() < 0.4:
            held.append(wordings[random.integers(len(wordings))])
        kept = [[w for w in notice if w in _NAMES or random.random() > 0.05] for _, notice in held]
        stretches.append(filled(kept, random.integers(WINDOW + 1)))
        labels.append([i for i, _ in held])
    y = np.zeros((len(stretches), len(NOTICES)), np.float32)
    for row, own in zip(y, labels):
        row[own] = 1
    features = np.unique(_features([words for _, words in wordings])[0])
    place, owner = _known(features, stretches)
    held = np.zeros((len(stretches), len(features) + 1), np.float32)
    np.add.at(held, (owner, place), 1)
    held[:, -1] = 1  # for the bias
    weights = _weights(held, y)
    return Classifier(features, weights[:-1], weights[-1], _calibrated(held, y))


def _wordings(family: str) -> list[list[str]]:
    """The words of each notice and tag of a family."""
    tags = [f"{TAG} {name}" for name in TAGS.get(family, [family])]
    return [_WORD.findall(notice.lower()) for notice in NOTICES[family] + tags]


def _pairs(words: list[str]) -> set[tuple[str, str]]:
    return set(zip(words, words[1:]))


def _likeness(window: list[str], family: str) -> float:
    """Largest share of a notice's word pairs that the window holds."""
    own = _pairs(window)
    return max(len(own & pairs) / len(pairs) for pairs in _TEMPLATES[family])


def _confirmed(window: list[str]) -> set[str]:
    """Families whose notices the window holds, names included.

    Notices differ by few words, such as a version: what the most alike accounts for is no sign of another.  Of
    those that are equally alike, the longest comes first, as shorter ones may be made up of parts of others.
    """
    own, found, known = _pairs(window), set(), set()
    words = set(window)
    alike = [(len(own & pairs) / len(pairs), family, pairs) for family, notices in _TEMPLATES.items() for pairs in notices]
    for share, family, pairs in sorted(alike, key=lambda a: (-a[0], -len(a[2]))):
        rest = pairs - known
        named = {w for pair in pairs for w in pair} & _NAMES <= words
        if share >= CONFIRMED and named and (family in found or len(own & rest) >= CONFIRMED * len(rest) > 0):
            found.add(family)
            known |= pairs
    return found


_TEMPLATES = {family: [_pairs(words) for words in _wordings(family)] for family in NOTICES}


def scan(docs: DataFrame, classifier: Classifier, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``licenses`` (confirmed families of ``NOTICES``, sorted) and ``unconfirmed`` (named, but like no notice) of each whole text.

    Null texts and texts without notices have empty lists.  One row per row of ``docs``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    @F.pandas_udf("licenses array<string>, unconfirmed array<string>")
    def find(texts: pd.Series) -> pd.DataFrame:
        model, names, out = shared.value, np.array(list(NOTICES)), []
        for content in texts:
            sure, unsure = set(), set()
            for window, chances in model.windows(content):
                named = set(names[chances >= model.least].tolist())
                sure |= named & _confirmed(window)
                unsure |= {family for family in named if _likeness(window, family) < CONFIRMED}
            out.append((sorted(sure), sorted(unsure - sure)))
        return pd.DataFrame(out, columns=["licenses", "unconfirmed"])

    return docs.select(F.col(doc_id).alias("doc_id"), find(F.coalesce(text, F.lit(""))).alias("f")).select("doc_id", "f.*")
