"""Line-first cleaning against a plain reading of the rules."""

import random
import re

from wareloom.llm.quality_rules import clean, judge

SENTENCES = [
    "The quick brown fox jumps over one lazy dog.",
    "Rain fell on the harbour for most of that week.",
    "Nobody had told her which train would leave first.",
    "A short note lay under the lamp, unsigned.",
]


def repeat_words(words, size=5):
    runs = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
    covered = set()
    for i, r in enumerate(runs):
        if runs.count(r) > 1:
            covered.update(range(i, i + size))
    return len(covered)


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        repeat_words(words),
    )


def test_measures_match_a_plain_count(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t ", "a b c d", "a b c d e a b c d e", "x " * 9, " é 𝄞 b\x0bc\x1cd"]
    texts += ["".join(rng.choice(["a", "b", "cc", " ", " ", "\n", "#", "é"]) for _ in range(n)) for n in (5, 40, 300, 300)]
    texts += ["".join(rng.choice(["a ", "b ", "c\n"]) for _ in range(4000))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in judge(df).select("doc.doc_id", "quality.*").collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        r = got[i]
        n = expected(t)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == n
        assert r.base_failed == (n[0] < 10 or 100 * n[4] > 20 * n[0])


def test_bad_lines_go_and_emptied_documents_are_rejected(spark):
    good = SENTENCES
    menu = "Home | News | Sport | Weather | Contact"
    rows = [
        (1, "\n".join(good), "a"),
        (2, "\n".join([menu, *good, "We use cookies to improve this page."]), "b"),
        (3, "\n".join([good[0], *[f"BUY!! NOW!! number{i}!! CHEAP{i}!!" for i in range(20)]]), "c"),
        (4, None, None),
        (4, None, None),
    ]
    # the extra columns carry names that the operator also uses
    df = spark.createDataFrame(rows, "doc_id long, text string, quality string").withColumnRenamed("doc_id", "doc")
    out = {r["doc"]: r for r in clean(df).collect()}
    assert clean(df).columns == df.columns
    assert set(out) == {1, 2}
    assert out[1]["text"] == "\n".join(good) and out[2]["text"] == "\n".join(good)


def test_empty_table(spark):
    assert judge(spark.createDataFrame([], "doc_id long, text string")).count() == 0
