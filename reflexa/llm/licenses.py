"""Find licence notices in documents by patience alignment with templates.

Words that stand once in the text and once in the template are anchors. The longest
run of anchors in the same order is kept, and the gaps between them are aligned the
same way. The share of template words that found a partner is the coverage.

Only stretches around a template's seeds are aligned. Seeds are so many of its words that
no notice with enough coverage lacks them all, so none is passed over, and a text of any
length takes time in proportion to the seeds it holds.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reflexa.session import table_path

LEAST_COVERAGE = 0.8
_LEADS = ("This work is licensed under the", "Licensed under the", "Licensed under", "Released under the", "Released under", "under")
_VERSIONED = {
    "Apache": ("1.0 1.1 2.0", ["*Apache* License", "*Apache* Software License"]),
    "GPL": ("1.0 2.0 3.0", ["*GNU* *General* Public License", "*GNU* *GPL*", "*GPL*"]),
    "LGPL": ("2.0 2.1 3.0", ["*GNU* *Lesser* General Public License", "*GNU* *Library* General Public License", "*GNU* *LGPL*", "*LGPL*"]),
    "AGPL": ("1.0 3.0", ["*GNU* *Affero* General Public License", "*GNU* *AGPL*", "*AGPL*"]),
    "GFDL": ("1.1 1.2 1.3", ["*GNU* *Free* *Documentation* License", "*GFDL*"]),
    "MPL": ("1.0 1.1 2.0", ["*Mozilla* Public License", "*MPL*"]),
    "EPL": ("1.0 2.0", ["*Eclipse* Public License", "*EPL*"]),
    "EUPL": ("1.0 1.1 1.2", ["*European* *Union* Public Licence", "*EUPL*"]),
    "CDDL": ("1.0 1.1", ["*Common* *Development* and *Distribution* License", "*CDDL*"]),
    "CPL": ("1.0", ["*Common* *Public* License"]),
    "Artistic": ("1.0 2.0", ["*Artistic* License"]),
    "AFL": ("1.1 1.2 2.0 2.1 3.0", ["*Academic* *Free* License"]),
    "OSL": ("1.0 1.1 2.0 2.1 3.0", ["*Open* *Software* License"]),
    "BSL": ("1.0", ["*Boost* Software License"]),
    "BUSL": ("1.1", ["*Business* *Source* License"]),
    "SSPL": ("1.0", ["*Server* *Side* Public License", "*SSPL*"]),
    "Elastic": ("2.0", ["*Elastic* License"]),
    "OFL": ("1.0 1.1", ["*SIL* Open Font License"]),
    "ODbL": ("1.0", ["*Open* *Database* License", "*ODbL*"]),
    "CC0": ("1.0", ["*CC0*", "*Creative* *Commons* *Zero*"]),
}
_PLAIN = {
    "MIT": ["*MIT* License", "*Expat* License"],
    "MIT-0": ["*MIT* *No* *Attribution* License"],
    "ISC": ["*ISC* License"],
    "BSD": ["*BSD* License"],
    "0BSD": ["*BSD* *Zero* *Clause* License", "*Zero*-*Clause* *BSD* License"],
    "BSD-2-Clause": ["*BSD* *2*-*Clause* License", "*2*-*Clause* *BSD* License", "*Simplified* *BSD* License"],
    "BSD-3-Clause": ["*BSD* *3*-*Clause* License", "*3*-*Clause* *BSD* License", "*New* *BSD* License", "*Modified* *BSD* License", "*Revised* *BSD* License"],
    "BSD-4-Clause": ["*BSD* *4*-*Clause* License", "*4*-*Clause* *BSD* License", "*Original* *BSD* License"],
    "Unlicense": ["*Unlicense*"],
    "Zlib": ["*zlib* License"],
    "WTFPL": ["*WTFPL*"],
    "PostgreSQL": ["*PostgreSQL* License"],
    "Python-2.0": ["*Python* Software Foundation License"],
    "MS-PL": ["*Microsoft* *Public* License"],
    "MS-RL": ["*Microsoft* *Reciprocal* License"],
}
_COMMONS = {"BY": [""], "BY-SA": ["ShareAlike", "Share Alike"], "BY-ND": ["NoDerivatives", "NoDerivs"], "BY-NC": ["NonCommercial", "Non-Commercial"],
            "BY-NC-SA": ["NonCommercial ShareAlike", "Non-Commercial Share Alike"], "BY-NC-ND": ["NonCommercial NoDerivatives", "NonCommercial NoDerivs"]}
_GNU_NOTICE = ("This program is free software: you can redistribute it and/or modify it under the terms of the {} as published by the Free Software Foundation, "
               "either version *{}* of the License, or (at your option) any later version")
_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
_BSD_TERMS = (f"{_BSD}: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
              "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation "
              "and/or other materials provided with the distribution. ")
_BSD_ADVERTISING = ("All *advertising* materials mentioning features or use of this software must display the following *acknowledgement*: "
                    "This product includes software developed by the organization. ")
_BSD_NAMES = ("*Neither* the name of the copyright holder nor the names of its contributors may be used to *endorse* or promote products derived from this software "
              "without specific prior written permission. ")
_BSD_END = "This software is provided by the copyright holders and contributors as is"
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"


def _common_templates() -> dict[str, str]:
    """Short lines of each licence and version, and the notices that stand in source files."""
    names = {name: list(forms) for name, forms in _PLAIN.items()}
    for family, (versions, forms) in _VERSIONED.items():
        names[family] = list(forms)
        for v in versions.split():
            names[f"{family}-{v}"] = [f"{form}{between}*{v}*" for form in forms for between in (", Version ", " ")]
        # written as one word, as in GPLv3
        if family.endswith("PL"):
            for v in versions.split():
                names[f"{family}-{v}"].append(f"*{family}v{v}*")
    for kind, long in _COMMONS.items():
        parts = [f"*{part}*" for part in kind.split("-")]
        shorts = {f"*CC* {' '.join([parts[0], *rest])}": None for rest in (parts[1:], parts[:0:-1])}
        forms = [*shorts, *(" ".join(["*Creative* *Commons* *Attribution*", *(f"*{w}*" for w in form.replace("-", " ").split())]) for form in long)]
        names[f"CC-{kind}"] = forms
        for v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            names[f"CC-{kind}-{v}"] = [f"{form} *{v}*" for form in forms]
    out = {name: "\n".join([*(f"{lead} {form}" for form in forms for lead in _LEADS), f"SPDX-License-Identifier: *{name}*"]) for name, forms in names.items()}
    for family in ("GPL", "LGPL", "AGPL"):
        for v in _VERSIONED[family][0].split():
            out[f"{family}-{v} notice"] = "\n".join(_GNU_NOTICE.format(form, v) for form in _VERSIONED[family][1] if "Public" in form)
    out["BSD"] += f"\n{_BSD}"
    return out | {
        "Apache-2.0 OR MIT": "Licensed under either of *Apache* License, Version *2.0* or *MIT* license at your option\n"
                             "SPDX-License-Identifier: *Apache-2.0* OR *MIT*\nSPDX-License-Identifier: *MIT* OR *Apache-2.0*",
        "Apache-2.0 notice": "Licensed under the *Apache* License, Version *2.0* (the \"License\"); you may not use this file except in compliance with the License. "
                             "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "MPL-1.1 notice": "The contents of this file are subject to the *Mozilla* Public License Version *1.1* (the \"License\"); "
                          "you may not use this file except in compliance with the License",
        "MPL-2.0 notice": "This Source Code Form is subject to the terms of the *Mozilla* Public License, v. *2.0*",
        "MIT notice": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, "
                      "to deal in the Software without restriction",
        "BSL-1.0 notice": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation "
                          "covered by this license to use, reproduce, display, distribute, execute, and transmit the Software",
        "ISC notice": f"{_ISC}, *provided* that the above copyright notice and this permission notice *appear* in all copies",
        "0BSD notice": _ISC,
        "BSD-2-Clause notice": _BSD_TERMS + _BSD_END,
        "BSD-3-Clause notice": _BSD_TERMS + _BSD_NAMES + _BSD_END,
        "BSD-4-Clause notice": _BSD_TERMS + _BSD_ADVERTISING + _BSD_NAMES + _BSD_END,
        "Unlicense notice": "This is free and unencumbered software released into the public domain. "
                            "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software",
        "Zlib notice": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely",
    }


#: Licence names and their notices, one on a line. Words in asterisks tell the licence and version from others: a match must hold them.
#: A name without a version stands for notices that give none, or one that is not listed.
TEMPLATES = _common_templates()
# a version is one word, and 2.0 the same as 2
_WORD = re.compile(r"([^\W\d_]+|\d+(?:\.\d*[1-9]\d*)*)(?:(?:\.0+)+(?!\d))?")
_MARKED = re.compile(r"\*([^*]+)\*")


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Pairs of (text word, template word) by patience alignment, in order."""
    found: list[tuple[int, int]] = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c] and (c or a == 0):
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1] and (d < len(template) or b == len(text)):
            b, d = b - 1, d - 1
            found.append((b, d))
        once = Counter(template[c:d])
        times = Counter(w for w in text[a:b] if w in once)
        place = {w: k for k, w in enumerate(template[c:d], c) if once[w] == 1 == times.get(w)}
        pairs = [(k, place[w]) for k, w in enumerate(text[a:b], a) if w in place]
        anchors = _longest_increasing(pairs)
        if anchors:
            found += anchors
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            gaps += [(p + 1, q, r + 1, s) for (p, r), (q, s) in zip(edges, edges[1:]) if p + 1 < q and r + 1 < s]
    return sorted(found)


def _longest_increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence whose second members rise, by patience sorting."""
    tops: list[int] = []
    piles: list[int] = []
    before: list[int] = []
    for k, (_, value) in enumerate(pairs):
        pile = bisect_left(tops, value)
        before.append(piles[pile - 1] if pile else -1)
        tops[pile : pile + 1] = [value]
        piles[pile : pile + 1] = [k]
    out, at = [], piles[-1] if piles else -1
    while at >= 0:
        out.append(pairs[at])
        at = before[at]
    return out[::-1]


class Template(NamedTuple):
    """A notice to look for: its words, the places of those that must match, its seeds with their places, how many words may lack,
    and the words that make it another licence if they stand between the others."""

    name: str
    words: list[str]
    distinct: frozenset[str]
    marked: frozenset[int]
    seeds: dict[str, int]
    spare: int
    foreign: frozenset[str] = frozenset()

    def names(self) -> frozenset[str]:
        return frozenset(self.words[k] for k in self.marked)


def _words(text: str) -> list[str]:
    # the one letter whose small form is longer would shift what follows
    return _WORD.findall(text.replace("\u0130", "I").lower())


def _template(name: str, text: str) -> Template:
    words: list[str] = []
    marked: set[int] = set()
    for k, part in enumerate(_MARKED.split(text)):
        new = _words(part)
        marked.update(range(len(words), len(words) + len(new)) if k % 2 else ())
        words += new
    spare = sum(k / len(words) >= LEAST_COVERAGE for k in range(len(words)))
    times = Counter(words)
    single = [k for k, w in enumerate(words) if times[w] == 1]
    if named := [k for k in single if k in marked]:
        seeds = {words[k]: k for k in sorted(named, key=lambda k: not words[k].isalpha())[:1]}
    elif len(single) > spare:
        # long words are the rarer ones in other text
        seeds = {words[k]: k for k in sorted(single, key=lambda k: -len(words[k]))[: spare + 1]}
    else:
        seeds = {w: words.index(w) for w in words}
    return Template(name, words, frozenset(words), frozenset(marked), seeds, spare)


class Templates:
    """Templates by their seeds."""

    def __init__(self, texts: Mapping[str, str]) -> None:
        self.by_seed: dict[str, list[Template]] = defaultdict(list)
        for name, text in texts.items():
            for line in filter(_WORD.search, text.splitlines()):
                template = _template(name, line)
                for seed in template.seeds:
                    self.by_seed[seed].append(template)
        for seed, near in self.by_seed.items():
            names = {t.names() for t in near}
            foreign = {own: frozenset().union(*(other for other in names if own < other)) for own in names}
            self.by_seed[seed] = [t._replace(foreign=foreign[t.names()] - t.distinct) if t.marked else t for t in near]


_DEFAULT = Templates(TEMPLATES)


def _match(words: list[str], at: int, before: int, after: int, template: Template, own: int) -> list[tuple[int, int]] | None:
    """Pairs of (text word, template word) for a template whose word ``own`` stands at ``at``; ``before`` and ``after`` are that word's next places."""
    size = len(template.words)
    rest = size - own - 1
    best: list[tuple[int, int]] = []
    # first with room for a quarter more words, which keeps the next notice out; then with room for a whole template more on both sides
    for low, high in ((at - own - own // 4 - 1, at + 2 + rest + rest // 4), (max(before + 1, at - own - size), min(after, at + 1 + rest + size))):
        low = max(0, low)
        if len(template.distinct.difference(words[low:high])) > template.spare:
            continue
        pairs = [(low + a, b) for a, b in align(words[low:at], template.words[:own])] + [(at, own)]
        pairs += [(at + 1 + a, own + 1 + b) for a, b in align(words[at + 1 : high], template.words[own + 1 :])]
        # words strewn over more than twice the template's length are no notice: the ends farthest off go
        while pairs[-1][0] - pairs[0][0] >= 2 * size:
            pairs.pop(0 if pairs[1][0] - pairs[0][0] > pairs[-1][0] - pairs[-2][0] else -1)
        if len(pairs) < size - template.spare or best and _weight(pairs) <= _weight(best):
            continue
        if template.marked.issubset(b for _, b in pairs) and template.foreign.isdisjoint(words[pairs[0][0] : pairs[-1][0]]):
            best = pairs
        if len(best) == size:
            break
    return best or None


def _weight(pairs: list[tuple[int, int]]) -> int:
    """Matching words less the words that stand between them."""
    return 2 * len(pairs) - (pairs[-1][0] - pairs[0][0] + 1)


def notices(text: str | None, templates: Templates = _DEFAULT) -> list[tuple[str, float, int, int]]:
    """(licence, coverage, first character, end) of each notice in a text; of notices that overlap, the one with the most matching words
    after those between them are taken off."""
    words = _words(text or "")
    seen = set(words)
    wanted = {}
    for seed in seen.intersection(templates.by_seed):
        if near := [t for t in templates.by_seed[seed] if len(t.distinct - seen) <= t.spare and all(t.words[k] in seen for k in t.marked)]:
            wanted[seed] = near
    if not wanted:
        return []
    places: dict[str, list[int]] = {seed: [] for seed in wanted}
    for k, word in enumerate(words):
        if word in places:
            places[word].append(k)
    found = set()
    for seed, near in wanted.items():
        for before, at, after in zip([-1, *places[seed]], places[seed], [*places[seed][1:], len(words)]):
            for template in near:
                if match := _match(words, at, before, after, template, template.seeds[seed]):
                    found.add((-_weight(match), -len(match) / len(template.words), match[0][0], template.name, match[-1][0]))
    if not found:
        return []
    spans = [m.span() for m in _WORD.finditer(text)]
    taken: list[tuple[int, int]] = []
    out = []
    for _, coverage, first, name, last in sorted(found):
        k = bisect_left(taken, (first, last))
        if (k == 0 or taken[k - 1][1] < first) and (k == len(taken) or last < taken[k][0]):
            taken.insert(k, (first, last))
            out.append((name, -coverage, spans[first][0], spans[last][1]))
    return sorted(out, key=lambda x: x[2])


def scan_licenses(documents: DataFrame, templates: Mapping[str, str] | None = None) -> DataFrame:
    """``doc_id`` and ``notices`` (``license``, ``coverage``, ``start``, ``end`` in characters), a row for each input row.

    A text that is null, empty or without notices has an empty array. Other columns are not read.
    ``templates`` are written as in ``TEMPLATES``, which is the default.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _DEFAULT if templates is None else Templates(templates)
        for batch in batches:
            found = [[dict(zip(("license", "coverage", "start", "end"), n, strict=True)) for n in notices(t, known)] for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, _NOTICES)], ["doc_id", "notices"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, notices array<struct<license:string,coverage:double,start:long,end:long>>")


_NOTICES = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int64()), ("end", pa.int64())]))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document of the ``documents`` table."""
    return scan_licenses(spark.read.parquet(table_path(tables_dir, "documents")))
