"""Licence places against a plain search word by word."""

import random
import re

from wareloom.llm.licence_scan import NAMES, NOTICES, scan


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = []
    for k, t in enumerate(NAMES):
        p = t.text.split()
        found += [(k, i) for i in range(len(words)) if words[i : i + len(p)] == p]
    return len(words), sorted(found)


def test_names_at_every_place(spark):
    rng = random.Random(4)
    pieces = ["MIT", "License", "license", "Apache", "general", "Public", "é", "mit", "\n", "-", "LICENSE.", "x"]
    texts = [None, "", "...", "MIT", "mit-license", "the Mit\n\nLicense, an apache  license é"]
    texts += [" ".join(rng.choice(pieces) for _ in range(n)) for n in (20, 200, 2000, 30_000)]
    texts += ["ends with mit", "license begins"]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, places int").coalesce(1)
    got = {r.doc_id: r for r in scan(df, NAMES).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        assert (got[i].n_words, sorted((p.template, p.word) for p in got[i].places)) == plain(t)
    assert scan(df.limit(0)).count() == 0


def test_notices_need_their_phrases(spark):
    notice = NOTICES[0].text
    changed = notice.replace("any person", "every person")
    broken = notice.replace("without restriction", "with restriction")
    df = spark.createDataFrame([(1, "x " + notice), (2, changed), (3, broken), (4, notice + " " + notice)], "doc_id long, text string")
    got = {r.doc_id: [(p.label, p.word) for p in r.places] for r in scan(df, NOTICES).collect()}
    assert got[1] == [("mit", 1)] and got[2] == [("mit", 0)] and got[3] == []
    assert got[4] == [("mit", 0), ("mit", len(notice.split()))]


def test_tags_and_common_names(spark):
    lines = {
        "// SPDX-License-Identifier: MIT": {"mit"},
        "BSD 3-Clause License": {"bsd"},
        "ISC License": {"isc"},
        "released under the GNU GPL v3": {"gpl"},
        "CC BY-SA 4.0": {"cc-by-sa"},
        "Creative Commons Attribution 4.0 International": {"cc-by"},
        "SPDX-License-Identifier: Apache-2.0": {"apache"},
        "SPDX-License-Identifier: CC-BY-NC-4.0": {"cc-by-nc"},
        "GNU Lesser General Public License": {"gpl", "lgpl"},
        "the committee gave a clause about the creative commons": set(),
    }
    df = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    got = {r.doc_id: {p.label for p in r.places} for r in scan(df).collect()}
    assert got == dict(enumerate(lines.values()))
