"""Licences of files, from their own notices or the nearest directory above.

Lines and sentences that speak of a licence are compared with templates of
notices, titles and grants by the cosine of sparse TF-IDF vectors. A licence file decides for its directory and all
below it, unless a nearer one or a file's own notice says otherwise.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_tabular.llm.tables import stored

# Names of common licences by SPDX identifier, as notices and the titles of full texts give them.
NAMES = {
    "0BSD": ["BSD Zero Clause License"],
    "Apache-1.1": ["Apache Software License, Version 1.1"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License Version 2.0, January 2004"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License - Version 1.0 - August 17th, 2003"],
    "CC0-1.0": ["CC0 1.0 Universal", "Creative Commons CC0 1.0 Universal"],
    "EPL-1.0": ["Eclipse Public License, Version 1.0"],
    "EPL-2.0": ["Eclipse Public License, Version 2.0"],
    "ISC": ["ISC License"],
    "MIT": ["MIT License"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib License"],
}
# GNU licences: identifier, name, version and the date in the title of its full text.
GNU = [
    ("GPL-1.0", "General Public License", "1", "February 1989"), ("GPL-2.0", "General Public License", "2", "June 1991"),
    ("GPL-3.0", "General Public License", "3", "29 June 2007"), ("LGPL-2.0", "Library General Public License", "2", "June 1991"),
    ("LGPL-2.1", "Lesser General Public License", "2.1", "February 1999"), ("LGPL-3.0", "Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero General Public License", "3", "19 November 2007"), ("GFDL-1.2", "Free Documentation License", "1.2", "November 2002"),
    ("GFDL-1.3", "Free Documentation License", "1.3", "3 November 2008"),
]
# Sentences that grant a licence, as its header or full text words them.
GRANTS = {
    "Apache-2.0": ['Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'],
    "BSD-2-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."],
    "0BSD": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal '
        "in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "Zlib": ["Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, "
             "subject to the following restrictions:"],
}
NOTICES = ["This work is licensed under the {}", "Released under the {}", "Distributed under the {}", "This file is available under a {}, see LICENSE for details"]
# Conditions of use of Creative Commons licences, by their part of the identifier.
CONDITIONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
              "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
# A further clause that makes the first licence the second.
THIRD_CLAUSE = re.compile(r"neither\s+the\s+names?\s+of|names?\s+of\s+.{1,200}?\s+may\s+not\s+be\s+used\s+to\s+endorse", re.I | re.S)
LEAST_COSINE = 0.7
LICENCE_FILES = r"(?i)^(licen[cs]e|copying|unlicense)([.-].*)?$"
_SPEAKS = re.compile(r"licen[cs]e|permission (?:is|to use)|redistribution and use|unencumbered|creative commons|\bcc[ -]by\b|\bcc0\b|gpl", re.I)
_TERM = re.compile(r"\w+(?:\.\d+)*")
_VERSION = re.compile(r"(?:version|v)[\s.]*(\d+(?:\.\d+)*)|(?<![\d.])(\d+\.\d+)(?![\d.]*\d)|(\d|zero)(?=[ -]clause)")
_VARIANT = re.compile(r"\b(?:lesser|library|affero|documentation license|nc|sa|nd)\b")
_SPELLINGS = [(re.compile(a), b) for a, b in [
    (r"non-?commercial", "nc"), (r"share-?alike", "sa"), (r"no-?deriv(?:ative)?s", "nd"), (r"licence", "license"), (r"\b(l|a)?gpl-?v?(?=\d)", r"\1gpl version "),
    (r"\blgpl\b", "gnu lesser general public license"), (r"\bagpl\b", "gnu affero general public license"), (r"\bgpl\b", "gnu general public license")]]
_COMMENT = re.compile(r"^[ \t]*(?:#+|//+|/?\*+|;+|--|%+|<!--)?[ \t]*", re.M)
_SENTENCE = re.compile(r"(?<=[.;:])\s+(?=[\"'(]?[A-Z])|\n\s*\n")


def wordings() -> list[tuple[str, str]]:
    """All templates: a licence and a text that names or grants it."""
    named = [(own, name) for own, names in NAMES.items() for name in names]
    for own, name, version, date in GNU:
        named += [(own, f"GNU {name}, version {version}"), (own, f"GNU {name} Version {version}, {date}")]
    for own, name in CONDITIONS.items():
        for version in ("2.0", "3.0", "4.0"):
            kind = "Unported" if version == "3.0" else "International" if version == "4.0" else "Generic"
            named += [(f"CC-{own}-{version}", f"CC {own} {version}"), (f"CC-{own}-{version}", f"Creative Commons {name} {version} {kind} License")]
    granted = [(own, text) for own, texts in GRANTS.items() for text in texts]
    for own, name, version, _ in GNU:
        granted.append((own, "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                             f"{name} as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version."))
    gnu = [own for own, *_ in GNU]
    tags = [(own, f"SPDX-License-Identifier: {own}{end}") for own in dict.fromkeys(own for own, _ in named) for end in (("", "-only", "-or-later") if own in gnu else ("",))]
    return [*named, *((own, notice.format(name)) for own, name in named for notice in NOTICES), *granted, *tags]


def spelled(text: str) -> str:
    """Lower case, with one spelling for names that have several."""
    text = text.lower()
    for found, instead in _SPELLINGS:
        text = found.sub(instead, text)
    return text


def variant(text: str) -> frozenset[str]:
    """What tells a licence from others of its family: versions, and words such as lesser or nc."""
    versions = {next(filter(None, m)).removesuffix(".0") for m in _VERSION.findall(text)}
    return frozenset(versions | set(_VARIANT.findall(text)))


def passages(text: str) -> set[str]:
    """Lines, pairs of lines and sentences of a text that speak of a licence, without comment marks."""
    if not _SPEAKS.search(text):
        return set()
    text = _COMMENT.sub("", text)
    lines = [" ".join(line.split()) for line in text.splitlines() if line.strip()]
    pairs = (f"{a} {b}" for a, b in zip(lines, lines[1:], strict=False) if len(a) + len(b) < 200 and _SPEAKS.search(a))
    sentences = (" ".join(s.split()) for s in _SENTENCE.split(text) if s)
    return {p for group in (lines, pairs, sentences) for p in group if _SPEAKS.search(p)}


class Templates:
    """TF-IDF vectors of the templates; terms that many families of licences share weigh little.

    A text only meets templates of its own version and variant, so a licence
    that has no template isn't taken for its nearest relative.
    """

    def __init__(self):
        named = [(name, variant(spelled(text)), Counter(_TERM.findall(spelled(text)))) for name, text in wordings()]
        families: dict[str, set[str]] = {}
        for name, _, terms in named:
            families.setdefault(name.partition("-")[0], set()).update(terms)
        seen = Counter(term for terms in families.values() for term in terms)
        # Words that no template has mostly name what is licensed, so they weigh half as much as the rarest others.
        self.unseen = math.log(1 + len(families)) / 2
        self.idf = {term: math.log(1 + len(families) / n) for term, n in seen.items()}
        self.vectors: dict[frozenset[str], list[tuple[str, dict[str, float]]]] = {}
        for name, kind, terms in named:
            self.vectors.setdefault(kind, []).append((name, self.vector(terms)))

    def vector(self, terms: Counter) -> dict[str, float]:
        weights = {t: n * self.idf.get(t, self.unseen) for t, n in terms.items()}
        length = math.sqrt(sum(w * w for w in weights.values())) or 1.0
        return {t: w / length for t, w in weights.items()}

    def best(self, text: str | None) -> tuple[str | None, float]:
        """The licence that some passage of a text comes closest to, and the cosine."""
        found: tuple[str | None, float] = (None, 0.0)
        for passage in map(spelled, passages(text or "")):
            own = self.vector(Counter(_TERM.findall(passage)))
            for name, template in self.vectors.get(variant(passage), []):
                cosine = round(sum(w * own.get(t, 0.0) for t, w in template.items()), 9)
                if (cosine, name) > (found[1], found[0] or ""):
                    found = name, cosine
        if found[0] == "BSD-2-Clause" and THIRD_CLAUSE.search(text):
            return "BSD-3-Clause", found[1]
        return found


def _notices(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    templates = Templates()
    for frame in filter(len, frames):
        best = [templates.best(t) for t in frame["text"]]
        yield pd.DataFrame({"doc_id": frame["doc_id"], "path": frame["path"], "own": [n if c >= LEAST_COSINE else None for n, c in best], "cosine": [c for _, c in best]})


def scan_licenses(files: DataFrame) -> DataFrame:
    """Licence of every file: doc_id, path, license, cosine and ``found_in``.

    Reads doc_id, path (parts joined by ``/``) and text; other columns are
    ignored and repeated rows stay. ``found_in`` is the file's own path, or the
    directory that the licence comes from; both are null where none applies. If
    a directory has several licence files, the closest match to a template
    counts. Null texts have no notice; a file without a path inherits nothing.
    """
    noticed = stored(files.select("doc_id", "path", "text").mapInPandas(
        _notices, f"doc_id {files.schema['doc_id'].dataType.simpleString()}, path string, own string, cosine double"), "notices")
    parts = F.split("path", "/")
    above = F.when(F.size(parts) > 1, F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))).otherwise(F.array(F.lit("")))

    is_file = F.element_at(parts, -1).rlike(LICENCE_FILES)
    deciding = noticed.where(is_file & F.col("own").isNotNull()).groupBy(F.element_at(above, -1).alias("directory")).agg(
        F.max_by("own", F.struct("cosine", "own")).alias("inherited"))
    # Directories, not files, look for the nearest licence: a full one asks once.
    directories = noticed.where("own is null and path is not null").select(F.element_at(above, -1).alias("home"), above.alias("above")).distinct()
    nearest = directories.select("home", F.explode("above").alias("directory")).join(deciding, "directory").groupBy("home").agg(
        F.max_by(F.struct("inherited", "directory"), F.length("directory")).alias("from"))
    found = noticed.withColumn("home", F.when(F.col("own").isNull(), F.element_at(above, -1))).join(nearest, "home", "left")
    return found.select(
        "doc_id", "path", F.coalesce("own", "from.inherited").alias("license"), F.when(F.col("own").isNotNull(), F.col("cosine")).alias("cosine"),
        F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("from.directory")).alias("found_in"))
