from __future__ import annotations

import random
import re

from marketlens.llm import licenses

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def base_places(text: str | None) -> tuple:
    """Words and phrase places of a text in plain Python."""
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_phrases_equal_plain_python(spark, tmp_path):
    rng = random.Random(6)
    parts = ["under", "the", "MIT", "license", "Apache", "version", "2", "cc", "by", "nc", "é", "x", "mİt", "20"]
    texts = [None, "", "...", "CC-BY-NC", "Under the MIT License. under the mit license", "cc by nc " * 3000, "under the mit licenses"]
    texts += ["".join(rng.choice(parts) + rng.choice([" ", "-", "\n", ", "]) for _ in range(rng.randint(1, 40))) for _ in range(500)]
    texts += [" ".join(rng.choice([*PHRASES, "and", "é"]) for _ in range(12)) for _ in range(50)]
    spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, licenses string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = licenses.run_license_scan(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert tuple(r)[1:6] == base_places(texts[r.doc_id]), texts[r.doc_id]
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_rules_priorities_and_suppression(spark):
    cases = {
        "SPDX-License-Identifier: BSD-3-Clause": {"bsd-3-clause"},
        "Licensed under the GNU Lesser General Public License, version 2.1": {"lgpl-2"},
        "released under the terms of the Mozilla Public License 2.0": {"mpl-2"},
        "This work is in the public domain.": {"public-domain"},
        "GNU General Public License v3.0 or later": {"gpl-3"},
        "CC BY-NC-SA 4.0": {"cc-by-nc-sa"},
        "Released under Apache 2.0": {"apache-2"},
        "Creative Commons Attribution-ShareAlike 4.0": {"cc-by-sa"},
        "CDDL 1.0": {"cddl-1"},
        "GNU Library General Public License version 2": {"lgpl-2"},
        "Expat license": {"mit"},
        "covered by Apache 2.0": {"apache-2"},
        "published by MIT Press, distributed by Ruby": set(),
        "a driving license and a zlib of words": set(),
        "she met the general public": set(),
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    for r in licenses.scan_licenses(docs).collect():
        text = list(cases)[r.doc_id]
        assert {d.label for d in r.licenses if not d.suppressed} == cases[text], (text, r.licenses)
    assert len(licenses.rules()) > 200 and licenses.scan_licenses(docs.limit(0)).count() == 0


def test_licenses_are_known_by_their_own_texts(spark):
    mit = """
     * Permission is hereby granted, free of charge, to any person obtaining a copy
     * of this software and associated documentation files (the "Software"), to deal
     * in the Software without restriction"""
    bsd = """Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met:"""
    grant = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    published = "under the terms of the GNU {}General Public License as published by the Free Software Foundation; either version {}"
    cases = {
        mit: {"mit"},
        mit.replace("in the Software without", "with the Software without"): {"ncsa"},
        mit.replace("free of charge", "for a fee"): set(),
        bsd: {"bsd"},
        bsd + " Neither the name of the Example Company nor the names of its contributors may be used to endorse or promote products": {"bsd", "bsd-3-clause"},
        bsd.replace("are permitted", "are forbidden"): set(),
        grant + ", provided that the above copyright notice appears": {"isc"},
        grant + ".": {"0bsd"},
        grant.replace("hereby", "not"): set(),
        published.format("", "2 of the License"): {"gpl-2"},
        published.format("Lesser ", "2.1 of the License"): {"lgpl-2"},
        "This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0.": {"mpl-2"},
        "Unless required by law, software is distributed on a CD": set(),
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    for r in licenses.scan_licenses(docs).collect():
        text = list(cases)[r.doc_id]
        assert {d.label for d in r.licenses if not d.suppressed} == cases[text], (text, r.licenses)


def test_suppression_equals_plain_python_on_many_detections(spark):
    rng = random.Random(8)
    parts = ["SPDX-License-Identifier: MIT", "under the MIT license", "licensed under the Apache License, version 2.0", "CC BY-NC 4.0", "GPLv3", "and"]
    rows = [(i, " ".join(rng.choice(parts) for _ in range(n))) for i, n in enumerate([3, 50, 900, 900])]
    for r in licenses.scan_licenses(spark.createDataFrame([*rows, rows[1]], "doc_id long, text string")).collect():
        seen = []
        for d in r.licenses:
            assert d.suppressed == any(end >= d.end and priority >= d.priority for end, priority in seen), (r.doc_id, d)
            seen.append((d.end, d.priority))
        assert len(seen) > 1000 or r.doc_id < 2


def examples(parsed) -> list[str]:
    """Texts for a parsed pattern that together take every alternative, with and without each optional part."""
    out = [""]
    for kind, value in parsed:
        match str(kind):
            case "LITERAL":
                options = [chr(value)]
            case "IN":
                options = [chr(c) for _, v in value for c in (range(v[0], v[1] + 1) if isinstance(v, tuple) else [v])]
            case "BRANCH":
                options = [x for branch in value[1] for x in examples(branch)]
            case "SUBPATTERN":
                options = examples(value[3])
            case "MAX_REPEAT":
                options = [*examples(value[2]), ""]
            case _:
                options = [""]
        n = max(len(out), len(options))
        out = [out[i % len(out)] + options[i % len(options)] for i in range(n)]
    return out


def test_every_rule_runs_on_all_that_it_matches(spark):
    rows = []
    for rule in licenses.rules():
        matched = [x for x in examples(re._parser.parse(rule.pattern)) if re.search(f"(?<= )(?:{rule.pattern})(?= )", f" {x} ")]
        assert matched, rule
        rows += [(x, rule.label, rule.priority) for x in matched]
    docs = spark.createDataFrame(rows, "text string, label string, priority int")
    for r in licenses.scan_licenses(docs).collect():
        assert (r.label, r.priority) in {(d.label, d.priority) for d in r.licenses}, r
