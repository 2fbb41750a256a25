"""Licence notices in wordings that differ from the templates. Files are made up for the tests."""

import math
from collections import Counter

import pytest

from spark_tabular.llm.licenses import _TERM, LEAST_COSINE, Templates, passages, scan_licenses, spelled, wordings

GNU_HEADER = """\
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {} as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version.
"""
BSD = """Copyright (c) 2020, Someone
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
  * Redistributions of source code must retain the above copyright notice.
"""
NOTICES = {
    "GPL-2.0": [GNU_HEADER.format("General Public License", 2), "Distributed under GPLv2", "GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991\n\nEveryone may copy this."],
    "GPL-3.0": [GNU_HEADER.format("General Public License", 3), "-- SPDX-License-Identifier: GPL-3.0-or-later"],
    "LGPL-2.1": [GNU_HEADER.format("Lesser General Public License", 2.1)],
    "LGPL-3.0": [GNU_HEADER.format("Lesser General Public License", 3)],
    "AGPL-3.0": [GNU_HEADER.format("Affero General Public License", 3)],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "These pages are available under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-ND-4.0": ["Photos are available under a Creative Commons Attribution-NoDerivatives 4.0 International licence."],
    "CC-BY-3.0": ["Released under CC BY 3.0."],
    "MPL-2.0": ["/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy was not distributed with this file, get one. */"],
    "ISC": ["Permission to use, copy, modify, and distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\n"
            "copyright notice and this permission notice appear in all copies."],
    "BSD-2-Clause": [BSD],
    "BSD-3-Clause": [BSD + "  * Neither the name of Someone nor the names of others may be used to endorse products."],
    "BSL-1.0": ["// Distributed under the Boost Software License, Version 1.0."],
    "MIT": ["Licensed under the MIT license, see LICENSE"],
    # No template has these versions or licences, and their relatives aren't taken for them.
    None: ["Released under CC BY 1.0.", "Licensed under the EUPL, version 1.2", "Released under the Mozilla Public License, version 1.0", "You need permission to use the kitchen", "", None],
}


@pytest.mark.parametrize("name", NOTICES)
def test_notices_in_other_words(name):
    templates = Templates()
    found = [templates.best(text) for text in NOTICES[name]]
    assert [own if cosine >= LEAST_COSINE else None for own, cosine in found] == [name] * len(found)


def test_every_template_finds_its_own_licence():
    templates = Templates()
    assert [(own, text) for own, text in wordings() if templates.best(text)[0] != own] == []


def test_cosines_equal_those_of_whole_vectors():
    texts = [Counter(_TERM.findall(spelled(text))) for _, text in wordings()]
    families = {name.split("-")[0]: {t for own, text in wordings() if own.split("-")[0] == name.split("-")[0] for t in _TERM.findall(spelled(text))} for name, _ in wordings()}
    weight = {t: math.log(1 + len(families) / sum(t in x for x in families.values())) for x in texts for t in x}
    line = "This work is licensed under the ISC License today"
    own = Counter(_TERM.findall(spelled(line)))

    def dot(a, b):
        return sum(a[t] * b[t] * weight.get(t, math.log(1 + len(families)) / 2) ** 2 for t in {*a, *b})

    assert passages(line) == {line}
    assert Templates().best(line)[1] == pytest.approx(max(dot(own, x) / math.sqrt(dot(own, own) * dot(x, x)) for x in texts))


def test_long_texts_repeated_rows_and_clashing_columns(spark):
    long = "no license is named here\n" * 20_000
    rows = [(1, "a/x", long + "Released under the ISC License.", "x", "x")] * 2 + [(1, "a/COPYING", "Released under the MIT License", None, None), (None, "a/b/y", long, None, None)]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, path string, text string, own string, home string"))
    assert sorted((r.path, r.license, r.found_in) for r in found.collect()) == [
        ("a/COPYING", "MIT", "a/COPYING"), ("a/b/y", "MIT", "a"), ("a/x", "ISC", "a/x"), ("a/x", "ISC", "a/x")]
