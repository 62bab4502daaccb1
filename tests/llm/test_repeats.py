"""Removed bytes against a dictionary of all windows of all texts."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from basketlens.llm import repeats


def _brute(texts, window):
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + window] for t in data for i in range(len(t) - window + 1))
    out = []
    for t in data:
        gone = bytearray(len(t))
        for i in range(len(t) - window + 1):
            if seen[t[i : i + window]] > 1:
                gone[i : i + window] = b"\1" * window
        runs = sum(gone[i] and (i == 0 or not gone[i - 1]) for i in range(len(t)))
        out.append((bytes(b for b, g in zip(t, gone) if not g), runs))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_all_windows(spark, seed):
    draw = random.Random(seed)
    prose = lambda n: "".join(draw.choice("abcdefg éß\n") for _ in range(n))
    passages = [prose(n) for n in (380, 399, 400, 401, 520, 1500, 3000)]
    texts = [None, "", prose(399), "a" * 900, "ab" * 450, "xyz" * 200 + prose(50), prose(5000)]
    for _ in range(60):
        parts = [prose(draw.choice([0, 3, 90, 700]))]
        for _ in range(draw.randrange(3)):
            p = draw.choice(passages)
            a = draw.randrange(0, max(1, len(p) - 390))
            if draw.random() < 0.4:  # a changed letter within the copy
                i = draw.randrange(len(p))
                p = p[:i] + "#" + p[i + 1 :]
            parts += [p[a:] if draw.random() < 0.5 else p, prose(draw.choice([0, 5, 300]))]
        texts.append("".join(parts))
    texts += texts[-3:]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string").repartition(6)
    found = {r.row.doc_id: (bytes(r.kept), r.n_spans) for r in repeats.remove_repeats(docs).collect()}
    expected = _brute(texts, 400)
    assert [found[i] for i in range(len(texts))] == expected
    assert any(runs > 1 for _, runs in expected)


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_reads_parts_of_arrow_batches(monkeypatch):
    texts = [b"first", b"", b"second text", b"third", b"4"]
    batch = pa.RecordBatch.from_pydict({"key": list(range(5)), "text": pa.array(texts, pa.binary())})
    for chunk in (1, 8, 100):
        monkeypatch.setattr(repeats, "CHUNK", chunk)
        found = {}
        for keys, data, ends in repeats._chunks([batch[:0], batch[1:4], batch[4:]]):
            found |= {int(k): bytes(data[a:b]) for k, a, b in zip(keys, [0, *ends], ends)}
        assert found == dict(enumerate(texts[1:], 1))
