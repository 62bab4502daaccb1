"""Counts of texts against regular expressions, and verdicts on texts made up for the test."""

import os
import random
import re
from collections import Counter

import pytest

from basketlens.llm import fertility

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR names no tokenizers")
WORDS = "the of and water house small green river people always under morning light garden story music winter".split()


def _expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_counts(spark):
    texts = [None, "", " \n\t", "a", "a b c a b c", "a b c d a b c\na b c d a b c\n\n\nx", "é ü ß 漢字 🙂 " * 9, "# * $ % & | < > #|#", "aaa " * 5000, "a b\x0bc\x0cd\re", "x y z", "long" * 20000]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    for row in fertility.measure(docs, MODEL).collect():
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == _expected(texts[row.doc_id]), texts[row.doc_id][:40]


def test_verdicts(spark):
    draw = random.Random(5)
    prose = [" ".join(draw.choices(WORDS, k=draw.randint(80, 400))) for _ in range(300)]
    junk = [" ".join(w + draw.choice(["%%%", "$$$", "&&&"]) for w in draw.choices(WORDS, k=300)), " ".join("�͸" * 3 for _ in range(200)) + " tail"]
    rows = [(i, t, "en") for i, t in enumerate(prose)] + [(1000 + i, t, "en") for i, t in enumerate(junk)] + [(2000, "too short", None), (2001, None, None)]
    kept = {r.doc_id: r.kept for r in fertility.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string"), MODEL).collect()}
    assert sum(kept[i] for i in range(300)) >= 297
    assert not any(kept[i] for i in (1000, 1001, 2000, 2001))


def test_empty_table(spark):
    assert fertility.quality_verdicts(spark.createDataFrame([], "doc_id long, text string, lang string"), MODEL).count() == 0
