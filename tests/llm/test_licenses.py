"""Licence notices: the alignment, edited notices, and the notices of the corpus."""

from reflexa.llm import licenses


def test_alignment_is_in_order_and_recursive():
    text = "x a b the c the d y".split()
    template = "a b the c the d".split()
    assert licenses.align(text, template) == [(1, 0), (2, 1), (3, 2), (4, 3), (5, 4), (6, 5)]
    assert licenses.align("c a b".split(), "a b c".split()) == [(1, 0), (2, 1)]
    assert licenses.align([], template) == []


def test_notices_in_odd_texts(spark):
    mit = licenses.TEMPLATES["MIT notice"]
    texts = [None, "", "a fine mit day", "Released under the MIT License.", "x " * 50_000 + "released UNDER the\nMIT license, " * 3, mit.replace("free of charge", "at no charge"),
             "Licensed under CC BY-NC 4.0.", "Licensed under the Apache License, Version 2.0.", "the GNU project"]
    rows = spark.createDataFrame([(k, t, "y") for k, t in enumerate(texts)], "doc_id long, text string, notices string")
    got = {r.doc_id: [n.license for n in r.notices] for r in licenses.scan_licenses(rows).collect()}
    assert got == {0: [], 1: [], 2: [], 3: ["MIT"], 4: ["MIT"] * 3, 5: ["MIT notice"], 6: ["CC-BY-NC-4.0"], 7: ["Apache-2.0"], 8: []}
    assert licenses.scan_licenses(rows.where("false")).count() == 0


def test_notices_with_other_words_between_or_instead():
    mit = licenses.TEMPLATES["MIT notice"].replace("granted", "given")
    lines = {"Released under the terms of the MIT License": "MIT", "Licensed under the terms of the Apache License, Version 2.0": "Apache-2.0", mit: "MIT notice"}
    for line, name in lines.items():
        for text in (line, f"Some words before. {line}. " * 3):
            assert [(n, text[a:b]) for n, _, a, b in licenses.notices(text)] == [(name, line)] * text.count(line)
    assert licenses.notices("Released in spring by a label of the north, under the roof of the hall that MIT had let, without a license") == []


def test_versions_and_variants_are_told_apart():
    gnu = "This work is licensed under the GNU {}General Public License, version {}"
    lines = {gnu.format("", 2): "GPL-2.0", gnu.format("", 3): "GPL-3.0", gnu.format("Lesser ", "2.1"): "LGPL-2.1", gnu.format("Affero ", "3.0"): "AGPL-3.0",
             "Licensed under CC BY-ND 4.0": "CC-BY-ND-4.0", "Licensed under CC BY-SA-NC 4.0": "CC-BY-NC-SA-4.0", "Licensed under CC BY 3.0": "CC-BY-3.0",
             "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "CC-BY-NC-4.0",
             "Licensed under the Mozilla Public License 2.0": "MPL-2.0", "Released under the ISC License": "ISC", "Released under the Unlicense": "Unlicense",
             "SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause", "Licensed under the Apache License": "Apache", "Released under the Harbour License": None}
    assert {line: next((n[0] for n in licenses.notices(line)), None) for line in lines} == lines
    for name, text in licenses.TEMPLATES.items():
        for line in text.replace("*", "").splitlines():
            assert [n[:2] for n in licenses.notices(line)] == [(name, 1.0)], line


def test_own_templates(spark):
    rows = spark.createDataFrame([(1, "Shared under the terms of the Harbour Licence 2"), (2, "Shared under the Harbour Licence 3"), (3, "Released under the MIT License")], "doc_id long, text string")
    got = licenses.scan_licenses(rows, {"Harbour-2": "Shared under the *Harbour* Licence *2*"}).collect()
    assert {r.doc_id: [n.license for n in r.notices] for r in got} == {1: ["Harbour-2"], 2: [], 3: []}


def test_corpus(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    lines = {"Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0", "Licensed under the Apache License, Version 2.0": "Apache-2.0",
             "This work is licensed under the GNU General Public License, version 3": "GPL-3.0", "Released under the MIT License": "MIT"}
    for r in licenses.document_licenses(spark, sf001).collect():
        assert {n.license for n in r.notices} == {name for line, name in lines.items() if line in texts[r.doc_id]}
        assert all(texts[r.doc_id][n.start : n.end] in lines for n in r.notices)
