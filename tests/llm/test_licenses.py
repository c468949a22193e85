"""Licence notices in the wordings that projects use, and base phrases by brute force."""

import re

from marketlake.llm import license_templates, licenses

MIT = next(t.text for t in license_templates.WHOLE_TEXTS if t.label == "mit")
BSD = next(t.text for t in license_templates.WHOLE_TEXTS if t.label == "bsd")
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def _notices(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: r for r in licenses.license_notices(docs).collect()}


def test_usual_wordings_get_their_labels(spark):
    conditions = BSD.replace("Redistributions of", "1. Redistributions of").replace("Redistributions in", "2. Redistributions in")
    texts = {
        MIT: "mit",
        f"Copyright 2020 A. Person\n\n{MIT.replace('AUTHORS OR COPYRIGHT HOLDERS', 'A PERSON AND THEIR FRIENDS')}": "mit",
        conditions.replace("COPYRIGHT HOLDERS AND CONTRIBUTORS", "EXAMPLE COMPANY"): "bsd",
        "# SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3.0",
        "under the GNU Lesser General Public License version 3": "gpl,lgpl-3.0",
        "under the terms of the GNU General Public License as published by the Free Software Foundation; "
        "either version 2 of the License, or (at your option) any later version": "gpl,gpl-2.0",
        "Licensed under the Apache License, Version 2.0.": "apache,apache-2.0",
        "We wrote about the MIT license today.": "mit",
        "Permission to enter is granted to nobody.": "",
    }
    found = _notices(spark, texts)
    assert [found[k].labels for k in range(len(texts))] == list(texts.values())
    assert found[0].score > 0.999 and found[1].score > 0.9 and found[2].score > 0.9
    assert found[3].score > 0.999 and abs(found[7].score - 0.5) < 0.001 and found[8].score == 0


def test_base_phrases_match_brute_force(spark):
    long = "word " * 50_000 + "MIT-License"
    texts = [None, "", "MIT", "mit License MIT  license", "Apache\nLicense; general public\tlicense", "smit license", "mit licenses", "\u00e4mit license", long, long]
    found = _notices(spark, texts)
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        labels = ",".join(sorted({label for _, label in places}))
        expected = (len(words), len(places), min(starts, default=None), max(starts, default=None), labels)
        assert tuple(found[k][1:6]) == expected
    assert _notices(spark, texts[:0]) == {}
