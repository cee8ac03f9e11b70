"""License texts and notices inside documents.

The winnowed fingerprints of all templates form an inverted index. A document
whose own fingerprint hits the index has a candidate template at a known
offset; a banded alignment of the words there tells how much of the template
the document holds, and where.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.text import code_points, whole_text
from basketry.llm.winnowing import winnow

#: Letters and digits in a hashed run, and runs in a window: any 17 shared ones in a row are found.
SIZE, WINDOW = 10, 8

_GPL_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the [[GNU {name} Public "
    "License]] as published by the Free Software Foundation, either version [[{version}]] of the License, or (at your "
    "option) any later version."
)
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

#: Notices by SPDX identifier. Words in double brackets tell a license from its relatives: a match must hold them, in a row.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version [[2.0]].",
        'Licensed under the Apache License, Version [[2.0]] (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "MIT": [
        "Released under the [[MIT]] License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ],
    # The opening alone does not tell how many clauses follow.
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ],
    "BSD-2-Clause": ["Released under the [[BSD 2-Clause]] License."],
    "BSD-3-Clause": ["Released under the [[BSD 3-Clause]] License."],
    "ISC": ["Released under the [[ISC]] License."],
    "MPL-2.0": [
        "Licensed under the Mozilla Public License, version [[2.0]].",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. [[2.0]]. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
}
for _short, _name, _versions in (("GPL", "General", "1 2 3"), ("LGPL", "Lesser General", "2.1 3"), ("LGPL", "Library General", "2"), ("AGPL", "Affero General", "3")):
    for _version in _versions.split():
        NOTICES[f"{_short}-{_version if '.' in _version else _version + '.0'}"] = [
            f"This work is licensed under the [[GNU {_name} Public License]], version [[{_version}]].",
            _GPL_NOTICE.format(name=_name, version=_version),
        ]
for _short, _name in _CREATIVE_COMMONS.items():
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        NOTICES[f"CC-{_short}-{_version}"] = [
            f"Licensed under CC [[{_short} {_version}]].",
            f"This work is licensed under a Creative Commons [[{_name} {_version}]] International License.",
        ]


def _templates() -> dict[str, list[str]]:
    """All notices, and the whole license texts beside this module."""
    texts = {path.stem: [path.read_text("utf-8")] for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}
    return {name: NOTICES.get(name, []) + texts.get(name, []) for name in [*NOTICES, *(texts.keys() - NOTICES.keys())]}


TEMPLATES = _templates()
#: Templates of more words are whole texts, whose words may shift freely. Of their fingerprint hashes, this share must be in the document.
LONG, LEAST_HITS = 80, 0.05

_WORD = re.compile(r"[^\W_]+")


@lru_cache(maxsize=1)
def _folded() -> np.ndarray:
    """The lower-case form of each letter and digit; 0 for all other characters."""
    small = (ord(c.lower()) if c.isalnum() and len(c.lower()) == 1 else ord(c) * c.isalnum() for c in map(chr, range(0x110000)))
    return np.fromiter(small, dtype=np.uint32, count=0x110000)


def _letters_and_digits(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The folded letters and digits of a text, and where in the text each stands."""
    chars = _folded()[code_points(text)]
    at = np.flatnonzero(chars)
    return chars[at], at


def align(template: list[str], words: list[str], band: int) -> list[tuple[int, int]]:
    """The longest common subsequence of two word lists, as index pairs, within a band.

    Word i of the template is only compared with words i - band to i + 2 * band
    of the other list, so the work is the template's length times the band.
    """
    length: dict[tuple[int, int], int] = {}
    for i in range(len(template) - 1, -1, -1):
        for j in range(min(len(words), i + 2 * band + 1) - 1, max(0, i - band) - 1, -1):
            skip = max(length.get((i + 1, j), 0), length.get((i, j + 1), 0))
            length[i, j] = max(skip, 1 + length.get((i + 1, j + 1), 0)) if template[i] == words[j] else skip
    pairs, i, j = [], 0, 0
    while i < len(template) and j < len(words) and length.get((i, j), 0):
        if template[i] == words[j] and length[i, j] == 1 + length.get((i + 1, j + 1), 0):
            pairs.append((i, j))
            i, j = i + 1, j + 1
        elif length.get((i + 1, j), 0) >= length.get((i, j + 1), 0):
            i += 1
        else:
            j += 1
    return pairs


def align_whole(template: list[str], words: list[str]) -> list[tuple[int, int]]:
    """The longest common subsequence of two word lists of any length, as index pairs.

    Each row of the table is one integer; a zero bit marks a place where the
    subsequence grows. A row follows from the one before by a few operations.
    """
    places: dict[str, int] = {}
    for j, word in enumerate(words):
        places[word] = places.get(word, 0) | 1 << j
    full = (1 << len(words)) - 1
    rows = [full]
    for word in template:
        row = rows[-1]
        same = row & places.get(word, 0)
        rows.append((row + same | row - same) & full)
    pairs, i, j = [], len(template), len(words)
    while i and j:
        if rows[i] >> (j - 1) & 1:
            j -= 1
        elif rows[i - 1] >> (j - 1) & 1:
            i, j = i - 1, j - 1
            pairs.append((i, j))
        else:
            i -= 1
    return pairs[::-1]


def _holds(phrases: list[tuple[int, list[str]]], pairs: list[tuple[int, int]], words: list[str]) -> bool:
    """Whether each phrase of a template, given with its place, stands between the matches around it."""
    for place, phrase in phrases:
        first = max((j + 1 for i, j in pairs if i < place), default=0)
        last = min((j for i, j in pairs if i >= place + len(phrase)), default=len(words))
        if not any(words[k : k + len(phrase)] == phrase for k in range(first, last - len(phrase) + 1)):
            return False
    return True


class TemplateIndex:
    """Templates with an inverted index from fingerprint hashes to (template, offset)."""

    def __init__(self, templates: dict[str, list[str]]):
        self.names = [name for name, texts in templates.items() for _ in texts]
        self.words = [_WORD.findall(t.lower()) for texts in templates.values() for t in texts]
        self.phrases, self.letters, self.least = [], [], []
        hashes, owner, offset = [], [], []
        for i, t in enumerate(t for texts in templates.values() for t in texts):
            marked = re.finditer(r"\[\[(.+?)]]", t, re.DOTALL)
            self.phrases.append([(len(_WORD.findall(t[: m.start()])), _WORD.findall(m[1].lower())) for m in marked])
            chars = _letters_and_digits(t)[0]
            found, at = winnow(chars, SIZE, WINDOW)
            self.letters.append(len(chars))
            self.least.append(LEAST_HITS * len(found))
            hashes += found.tolist()
            owner += [i] * len(found)
            offset += at.tolist()
        order = np.argsort(np.array(hashes, dtype=np.uint64), kind="stable")
        self.hashes = np.array(hashes, dtype=np.uint64)[order]
        self.owner, self.offset = np.array(owner, dtype=np.int64)[order], np.array(offset, dtype=np.int64)[order]

    def candidates(self, text: str) -> tuple[list[tuple[int, int, int]], np.ndarray]:
        """(template, first start, last start) for the index hits, and the letter positions that starts refer to.

        Each start of a notice stands alone. Those of a whole text lie close
        together, and so many of them make one candidate.
        """
        chars, at = _letters_and_digits(text)
        hashes, where = winnow(chars, SIZE, WINDOW)
        first, last = np.searchsorted(self.hashes, hashes, "left"), np.searchsorted(self.hashes, hashes, "right")
        found, whole = set(), defaultdict(list)
        for k in np.flatnonzero(last > first):
            for entry in range(first[k], last[k]):
                template, start = int(self.owner[entry]), max(0, int(where[k] - self.offset[entry]))
                if len(self.words[template]) > LONG:
                    whole[template].append(start)
                else:
                    found.add((template, start, start))
        for template, starts in whole.items():
            if len(starts) >= self.least[template]:
                starts = np.sort(starts)
                for group in np.split(starts, np.flatnonzero(np.diff(starts) > self.letters[template] // 8) + 1):
                    if len(group) >= self.least[template]:
                        found.add((template, int(group[0]), int(group[-1])))
        return sorted(found), at

    def scan(self, text: str, coverage: float, band: int) -> list[tuple[str, float, int, int]]:
        """(license, coverage, start, end) of each match; overlapping matches of one license count once."""
        candidates, at = self.candidates(text)
        best: list[tuple[int, float, int, int, str]] = []
        for template, start, last in candidates:
            wanted = self.words[template]
            begin = int(at[start])
            # Begin at the start of a word.
            while begin and text[begin - 1].isalnum():
                begin -= 1
            if len(wanted) > LONG:
                reach = int(at[min(len(at) - 1, last + self.letters[template] * 9 // 8)]) + 1
                spans = [m.span() for m in _WORD.finditer(text, begin, reach)]
                words = [text[a:b].lower() for a, b in spans]
                pairs = align_whole(wanted, words)
            else:
                reach = begin + 3 * sum(len(w) + 1 for w in wanted) + 64
                spans = [m.span() for m in _WORD.finditer(text, begin, reach)][: len(wanted) + 2 * band]
                words = [text[a:b].lower() for a, b in spans]
                pairs = align(wanted, words, band)
            if pairs and len(pairs) >= coverage * len(wanted) and _holds(self.phrases[template], pairs, words):
                best.append((len(pairs), len(pairs) / len(wanted), spans[pairs[0][1]][0], spans[pairs[-1][1]][1], self.names[template]))
        kept: list[tuple[str, float, int, int]] = []
        for _, share, start, end, name in sorted(best, key=lambda x: (-x[0], -x[1], x[2], x[3], x[4])):
            if all(end <= s or start >= e for _, _, s, e in kept):
                kept.append((name, share, start, end))
        return sorted(kept, key=lambda x: x[2])


def find_licenses(docs: DataFrame, templates: dict[str, list[str]] | None = None, coverage: float = 0.8, band: int = 4) -> DataFrame:
    """(doc_id, license, coverage, start, end) for every license text in ``docs`` (doc_id, text).

    ``coverage`` is the share of a template's words that the document must
    hold in order; ``band`` bounds how far a notice's words may shift. Positions are
    in code points, the end exclusive. Where matches overlap, the one with the
    most matching words stays, then the one with the highest coverage. Null and empty texts have no
    match, repeated rows match each, other columns are ignored.
    """
    index = TemplateIndex(TEMPLATES if templates is None else templates)

    def matches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(i, *m) for i, t in zip(batch["doc_id"], batch["text"]) for m in index.scan(t, coverage, band)]
            yield pd.DataFrame(rows, columns=["doc_id", "license", "coverage", "start", "end"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", whole_text().alias("text")).filter(F.length("text") > 0)
    return rows.mapInPandas(matches, f"doc_id {kind}, license string, coverage double, start long, end long")
