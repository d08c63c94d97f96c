"""Find licences in documents by comparing windows of their words with licence templates.

Templates are notices and grants, kept here, and whole licence texts, kept in
``licence_texts`` by SPDX identifier.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import cache
from importlib import resources
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The usual wording of licence notices and grants, by SPDX identifier; known_templates() adds those that follow a pattern.
NOTICES = {
    "MIT": ("Released under the MIT License.",
            "Licensed under the MIT License.",
            "MIT License (MIT)",
            "MIT License Copyright (c)",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",
                   "Licensed under Apache 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",
                     "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                     "that the following conditions are met:"),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "ISC": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies.",),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
    "Zlib": ("This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
             "held liable for any damages arising from the use of this software.",),
    "BSL-1.0": ("Distributed under the Boost Software License, Version 1.0.",),
    "EPL-1.0": ("This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License v1.0",),
    "EPL-2.0": ("This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License 2.0",),
    "CC0-1.0": ("Licensed under CC0 1.0.",),
}
GNU_LICENCES = {"GPL": ("General", "1.0 2.0 3.0"), "LGPL": ("Lesser General", "2.1 3.0"), "AGPL": ("Affero General", "3.0")}
CC_TERMS = {"": "", "-SA": "-ShareAlike", "-NC": "-NonCommercial", "-ND": "-NoDerivatives", "-NC-SA": "-NonCommercial-ShareAlike",
            "-NC-ND": "-NonCommercial-NoDerivatives"}
CC_VERSIONS = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic"}
# Words that tell one licence from another with otherwise the same notice.
FAMILIES = set("mit isc apache mozilla eclipse boost gpl lgpl agpl lesser library affero cc0 sa nc nd sharealike "
               "noncommercial noderivatives noderivs bsd zlib unlicense artistic ofl ncsa gfdl mpl epl bsl".split())
# Words that deny a notice when they stand just before it; "isn't" is read as "isn" and "t".
DENIALS = set("not never no nor cannot isn wasn aren weren".split())
# Longer templates differ enough in their wording, and number their clauses.
NOTICE_WORDS = 80
LEAST_DICE = 0.8
_WORDS = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")
_NUMBER = re.compile(r"(?:[a-z]*v)?([0-9]+(?:\.[0-9]+)*)")


@cache
def known_templates() -> dict[str, tuple[str, ...]]:
    """All built-in templates by SPDX identifier."""
    found = {name: list(texts) for name, texts in NOTICES.items()}
    for short, (kind, versions) in GNU_LICENCES.items():
        for version in versions.split():
            number = version.removesuffix(".0")
            licence = f"GNU {kind} Public License"
            found[f"{short}-{version}"] = [
                f"This work is licensed under the {licence}, version {number}.",
                f"Licensed under the {short}v{number}.",
                f"under the terms of the {licence} version {number} as published by the Free Software Foundation",
                "This program is free software: you can redistribute it and/or modify it under the terms of the "
                f"{licence} as published by the Free Software Foundation, either version {number} of the License, or (at "
                "your option) any later version."]
    found["LGPL-2.0"] = [text.replace("General", "Library General").replace("version 1", "version 2")
                         for text in found["GPL-1.0"] if "General" in text]
    for short, terms in CC_TERMS.items():
        for version, area in CC_VERSIONS.items():
            found[f"CC-BY{short}-{version}"] = [
                f"Licensed under CC BY{short} {version}.",
                f"This work is licensed under a Creative Commons Attribution{terms} {version} {area} License."]
    for file in resources.files(__package__).joinpath("licence_texts").iterdir():
        if file.name.endswith(".txt"):
            found.setdefault(file.name.removesuffix(".txt"), []).append(file.read_text("utf-8"))
    for name, texts in found.items():
        texts.append(f"SPDX-License-Identifier: {name}")
    return {name: tuple(texts) for name, texts in found.items()}


def marks(words: list[str]) -> tuple[set[str], set[str]]:
    """The family words and the version numbers in a passage; 2.0, v2 and 2 are one version."""
    numbers = {m[1].removesuffix(".0") for m in map(_NUMBER.fullmatch, words) if m}
    return FAMILIES.intersection(re.sub(r"v[0-9.]+$", "", w) for w in words), numbers


class Template(NamedTuple):
    name: str
    pairs: frozenset[tuple[str, str]]
    length: int
    marks: tuple[set[str], set[str]] | None  # of a notice


class Match(NamedTuple):
    score: int  # word pairs of the template that are there, less those that are missing
    dice: float
    name: str
    start: int
    end: int
    versioned: bool  # a notice that names a version


class LicenceScan:
    """Compares templates with all windows of a text that are about as long, by Dice over pairs of neighbouring words."""

    def __init__(self, templates: dict[str, tuple[str, ...]], least: float = LEAST_DICE):
        self.least = least
        self.templates = []
        for name, texts in templates.items():
            for text in texts:
                words = _WORDS.findall(text.lower())
                if len(words) > 1:
                    self.templates.append(Template(name, frozenset(zip(words, words[1:])), len(words) - 1,
                                                   marks(words) if len(words) <= NOTICE_WORDS else None))
        self.known = frozenset().union(*(t.pairs for t in self.templates))

    def _matches(self, template: Template, words: list[str], pairs: list[tuple[str, str]]) -> list[Match]:
        """The closest window of each stretch of the text that reaches the threshold."""
        hits = [k for k, pair in enumerate(pairs) if pair in template.pairs]
        found = []
        for stretch in (0.8, 1, 1.25, 1.5):
            size, first, held, best = max(1, round(stretch * template.length)), 0, Counter(), None
            for last, end in enumerate(hits):
                held[pairs[end]] += 1
                while end - hits[first] >= size:
                    held[pairs[hits[first]]] -= 1
                    if not held[pairs[hits[first]]]:
                        del held[pairs[hits[first]]]
                    first += 1
                start = hits[first]
                others = end - start - (last - first)
                dice = 2 * len(held) / (len(held) + others + len(template.pairs))
                if best and start > best.end:
                    found.append(best)
                    best = None
                if dice >= self.least and (best is None or dice > best.dice) and self._agrees(template, words, start, end + 2):
                    best = Match(2 * len(held) - len(template.pairs), dice, template.name, start, end, bool(template.marks and template.marks[1]))
            if best:
                found.append(best)
        return found

    @staticmethod
    def _agrees(template: Template, words: list[str], start: int, end: int) -> bool:
        if template.marks is None:
            return True
        if DENIALS.intersection(words[max(0, start - 3):start]):
            return False
        families, numbers = marks(words[start:end])
        return families == template.marks[0] and numbers >= template.marks[1]

    def scan(self, text: str | None) -> list[dict]:
        """The best match of each licence in a text; of licences found in one place, the one that explains it best."""
        words = _WORDS.findall((text or "").lower())
        pairs = list(zip(words, words[1:]))
        known = self.known.intersection(pairs)
        matches = []
        for template in self.templates:
            # Dice reaches the threshold only if this share of the template is there.
            need = self.least / (2 - self.least) * len(template.pairs) - 1e-9
            if len(known) >= need and len(known & template.pairs) >= need:
                matches += self._matches(template, words, pairs)
        # Licences of one family share most of their text; the grant that a text shows at its end tells which it is.
        grants = [m for m in matches if m.versioned and m.score >= 20]
        inside = lambda m: {g.name for g in grants if m.start <= g.start and g.end <= m.end}
        matches = [m for m in matches if m.versioned or not inside(m) or m.name in inside(m)]
        kept: list[Match] = []
        for match in sorted(matches, reverse=True):
            if all(match.name == k.name or match.end < k.start or k.end < match.start for k in kept):
                kept.append(match)
        best: dict[str, float] = {}
        for match in kept:
            best[match.name] = max(match.dice, best.get(match.name, 0.0))
        return [{"licence": name, "dice": best[name]} for name in sorted(best)]


def find_licences(docs: DataFrame, templates: dict[str, tuple[str, ...]] | None = None, text_column: str = "text",
                  result: str = "licences") -> DataFrame:
    """Add the licences that each text names, with the similarity of the closest passage.

    ``result`` is an array of (licence, dice), in order of names, and empty for
    a text that is null, empty or without a notice.  An input column of that
    name is replaced; all other columns and rows stay.
    """
    scan = LicenceScan(known_templates() if templates is None else templates)

    kind = pa.list_(pa.struct([("licence", pa.string()), ("dice", pa.float64())]))

    @F.arrow_udf("array<struct<licence:string,dice:double>>")
    def licences(texts: pa.Array) -> pa.Array:
        return pa.array([scan.scan(text) for text in texts.to_pylist()], kind)

    return docs.withColumn(result, licences(F.col(text_column).cast("string")))


def document_licences(spark: SparkSession, base: str) -> DataFrame:
    """Licences named in every row of the ``documents`` table."""
    docs = find_licences(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text"))
    return docs.select("doc_id", F.size("licences").alias("n_licences"), "licences")
