"""SimHash groups against a comparison of all pairs, and Golay keys against their guarantee."""

import numpy as np
import pytest
import xxhash

from basketlens.llm import golay, simhash
from basketlens.llm.components import components

# Texts made up for these tests.
BASE = " ".join(f"w{i}" for i in range(300))


def _brute(rows):
    def fingerprint(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 4:
                    group[i] = group[j] = min(group[i], group[j])
    least = {}
    for g, (doc_id, _) in zip(group, rows):
        if doc_id is not None:
            least[g] = min(least.get(g, doc_id), doc_id)
    return sorted(((r[0], p, least.get(g)) for r, p, g in zip(rows, prints, group)), key=str)


@pytest.mark.parametrize("bits", [21, 22, 23])
def test_words_two_bits_apart_share_a_codeword(bits):
    rng = np.random.default_rng(bits)
    ones = rng.integers(0, 1 << bits, 3000).astype(np.uint32)
    others = ones ^ (1 << rng.integers(0, bits, 3000)).astype(np.uint32) ^ (1 << rng.integers(0, bits, 3000)).astype(np.uint32)
    for a, b in zip(golay.nearby(ones, bits), golay.nearby(others, bits)):
        assert set(a[a >= 0]) & set(b[b >= 0])


def test_groups_equal_all_pairs(spark):
    rows = [(10, BASE), (11, BASE.upper()), (12, BASE + " end"), (13, "start " + BASE), (14, BASE.replace("w150 ", "x ")), (7, None), (8, ""), (9, " \t\n")]
    rows += [(20, "one"), (20, "one"), (21, "one two three"), (None, BASE), (None, "alone here"), (22, "ü é ß " * 50), (23, "a " * 5000), (24, "x" * 20000)]
    found = simhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = sorted(((r.doc_id, r.simhash % (1 << 64), r.component_id) for r in found), key=str)
    assert got == _brute(rows)


def test_long_runs_keep_every_group():
    rng = np.random.default_rng(0)
    centres = rng.integers(0, 1 << 63, 5).astype(np.uint64)
    prints = np.concatenate([c ^ (np.uint64(1) << rng.integers(0, 64, 60).astype(np.uint64)) for c in centres])
    links = simhash._compare(np.zeros(300, np.int32), prints.view(np.int64), np.arange(300), 4)
    group = list(range(300))
    for _ in range(300):
        for a, b in links.itertuples(index=False):
            group[a] = group[b] = min(group[a], group[b])
    assert group == [i // 60 * 60 for i in range(300)]
    assert len(links) < 600


def test_one_document_of_each_group_stays(spark):
    rows = [(3, BASE, "a"), (1, BASE + " end", "b"), (1, BASE + " end", "b"), (5, "other words here now", "c"), (None, "nameless text of its own", None), (6, None, "d"), (9, "", "e")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component_id string"))
    assert kept.columns == ["doc_id", "text", "component_id"]
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 5, 6]


def test_empty_table(spark):
    assert simhash.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (2, 1)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 160)}
