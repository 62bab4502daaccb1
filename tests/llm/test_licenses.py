"""Notices in all wordings are named, and ordinary text isn't."""

import random
import textwrap

from basketlens.llm import licenses

WORDS = "the license of this driver allows work in public version three free general copy music garden terms people".split()


def test_notices_and_ordinary_text(spark):
    draw = random.Random(1)
    prose = lambda: " ".join(draw.choices(WORDS, k=draw.randint(5, 150)))
    rows = [(i, "\n".join([prose(), prose()])) for i in range(200)]
    expected = {i: [] for i in range(200)}
    for family, notices in licenses.NOTICES.items():
        for notice in notices:
            expected[len(rows)] = [family]
            rows.append((len(rows), f"{prose()}\n{notice}.\n{prose()}"))
    rows += [(900, None), (901, ""), (902, "word " * 20000), (903, "Released under the MIT License.\nLicensed under CC BY-NC 4.0.")]
    expected |= {900: [], 901: [], 902: [], 903: ["CC-BY-NC-4.0", "MIT"]}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.licenses for r in licenses.scan(docs, licenses.train(docs)).collect()}
    wrong = {i: (found[i], expected[i]) for i in expected if found[i] != expected[i]}
    assert not wrong
    assert licenses.scan(docs.limit(0), licenses.train(docs.limit(0))).count() == 0


def test_wrapped_notices_in_comments(spark):
    draw = random.Random(2)
    prose = lambda: " ".join(draw.choices(WORDS, k=draw.randint(5, 80)))
    rows, expected = [(i, prose()) for i in range(100)], {i: [] for i in range(100)}
    for family, notices in licenses.NOTICES.items():
        for notice in notices:
            for mark in ("", "# ", " * ", "// ", "dnl "):
                for width in (30, 75):
                    expected[len(rows)] = [family]
                    lines = textwrap.wrap(f"{prose()} {notice}. {prose()}", width)
                    rows.append((len(rows), "\n".join(["int x;", "", *(mark + line for line in lines), "", "int y;"])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.licenses for r in licenses.scan(docs, licenses.train(docs)).collect()}
    assert not {i: (found[i], expected[i]) for i in expected if found[i] != expected[i]}


def test_several_notices_in_a_line(spark):
    rows, expected = [], {}
    for first, notices in licenses.NOTICES.items():
        for second, others in licenses.NOTICES.items():
            for notice, other in zip(notices, others):
                expected[len(rows)] = sorted({first, second})
                rows.append((len(rows), f"{notice}. {other}."))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    plain = spark.createDataFrame([(" ".join(WORDS[i:] + WORDS[:i]),) for i in range(len(WORDS))], "text string")
    found = {r.doc_id: r.licenses for r in licenses.scan(docs, licenses.train(plain)).collect()}
    assert not {i: (found[i], expected[i]) for i in expected if found[i] != expected[i]}


def _found(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    plain = spark.createDataFrame([(" ".join(WORDS[i:] + WORDS[:i]),) for i in range(len(WORDS))], "text string")
    return {texts[r.doc_id]: r.licenses for r in licenses.scan(docs, licenses.train(plain)).collect()}


def test_similar_licences_are_not_taken_for_each_other(spark):
    names = {
        "GNU Lesser General Public License, version 3": "LGPL-3.0",
        "GNU Lesser General Public License, version 2.1": "LGPL-2.1",
        "Apache License, Version 1.1": "Apache-1.1",
        "Eclipse Public License, version 2.0": "EPL-2.0",
    }
    expected = {f"This library is licensed under the {name}.": [family] for name, family in names.items()}
    found = _found(spark, [*expected, *names])
    assert {text: found[text] for text in expected} == expected
    assert all(set(found[name]) <= {family} for name, family in names.items())  # a name alone is no notice


def test_tags(spark):
    tag = "SPDX-License-Identifier:"
    expected = {f"{tag} {name}": [family] for family in licenses.NOTICES for name in licenses.TAGS.get(family, [family])}
    expected |= {
        f"// {tag} GPL-2.0+\nint main() {{}}": ["GPL-2.0"],
        f"# {tag} (MIT OR Apache-2.0)\nimport os": ["Apache-2.0", "MIT"],
        f"/* {tag} LGPL-2.1-or-later AND BSD-3-Clause */": ["BSD", "LGPL-2.1"],
        f"{tag} Zlib": [],
        "the MIT campus": [],
    }
    found = _found(spark, list(expected))
    assert not {text: (found[text], names) for text, names in expected.items() if found[text] != names}


def test_unknown_licences(spark):
    # Names of licences made up for the test.
    texts = ["Licensed under the Harbour Public License, version 2.0", "Released under the Lantern License", "subject to the terms of the Orchard License, v. 4.0"]
    assert not any(_found(spark, texts).values())
