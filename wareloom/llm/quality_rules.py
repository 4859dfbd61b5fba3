"""Line-first cleaning of documents, then document rules.

Each line is judged by itself: a long line with no sentence mark, a navigation bar,
a line of decorated or shouted words, or known boilerplate is removed.  A
document is rejected when too much of its text went with such lines, when it
is too short, or when too many of its words sit in repeated word runs.  Every
step is a built-in SQL function, so no row leaves the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
SENTENCE_MARK = r"[.!?…。！？؟।]"
#: What a text must hold for a navigation or decoration rule to apply at all.
SUSPECT = r"[|»•·>]|[!?#*$%&|<>~=_]{2}"
#: Separators that stand alone between the entries of a menu or breadcrumb.
NAVIGATION_MARK = r"(?<=^|[\x20\x09-\x0D])(?:\||>|»|•|·)(?=$|[\x20\x09-\x0D])"
#: Words with a doubled mark at their end, such as "SALE!!" or "offer***".
DECORATED_WORD = r"[!?#*$%&|<>~=_]{2,}(?=$|[\x20\x09-\x0D])"
#: Phrases of page furniture, matched without regard to case.
BOILERPLATE = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "privacy policy",
    "sign up for our newsletter",
    "terms of service",
    "terms of use",
    "we use cookies",
)


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules; shares are between 0 and 1."""

    min_words: int = 10
    max_repeat_share: float = 0.2
    repeat_window: int = 5
    unpunctuated_chars: int = 80
    min_navigation_marks: int = 3
    max_navigation_share: float = 0.15
    max_decorated_share: float = 0.3
    boilerplate_words: int = 40
    max_lost_share: float = 0.5


def words_of(text: Column) -> Column:
    """Words of a text, split at ASCII white space; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def _punctuated(line: Column, rules: QualityRules) -> Column:
    return (F.char_length(line) < rules.unpunctuated_chars) | line.rlike(SENTENCE_MARK)


def _line_stays(line: Column, rules: QualityRules) -> Column:
    n = F.regexp_count(line, F.lit(WORD))
    marks = F.regexp_count(line, F.lit(NAVIGATION_MARK))
    navigation = (marks >= rules.min_navigation_marks) & (marks > n * rules.max_navigation_share)
    decorated = F.regexp_count(line, F.lit(DECORATED_WORD)) > n * rules.max_decorated_share
    furniture = _holds_boilerplate(F.lower(line)) & (n <= rules.boilerplate_words)
    return _punctuated(line, rules) & ~(navigation | decorated | furniture)


def _holds_boilerplate(lowered: Column) -> Column:
    return reduce(lambda a, b: a | b, [lowered.contains(p) for p in BOILERPLATE])


def _repeat_words(df: DataFrame, size: int) -> DataFrame:
    """Add ``_repeat_words``: words inside a ``size``-word run that the text
    holds twice or more, the first occurrence included.

    Runs are compared by a 64-bit hash within one document.  Only documents
    with a repeated run sort their runs to find the places."""
    run = F.xxhash64
    df = df.withColumn(
        "_runs",
        F.when(
            F.size("_words") >= size,
            F.transform(
                F.sequence(F.lit(1), F.size("_words") - (size - 1)),
                lambda i: run(*[F.element_at("_words", (i + k).cast("int")) for k in range(size)]),
            ),
        ).otherwise(F.array().cast("array<bigint>")),
    )
    df = df.withColumn(
        "_sorted",
        F.when(
            F.size(F.array_distinct("_runs")) < F.size("_runs"),
            F.sort_array(F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("at")))),
        ).otherwise(F.array().cast("array<struct<h:bigint,at:int>>")),
    )
    last = F.size("_sorted") - 1
    same = lambda x, i, j: F.get("_sorted", j)["h"] == x["h"]
    df = df.withColumn(
        "_places",
        F.sort_array(
            F.transform(
                F.filter(
                    "_sorted",
                    lambda x, i: ((i > 0) & same(x, i, i - 1)) | ((i < last) & same(x, i, i + 1)),
                ),
                lambda x: x["at"],
            )
        ),
    )
    covered = F.transform(
        "_places",
        lambda p, i: F.when(i == F.size("_places") - 1, F.lit(size)).otherwise(
            F.least(F.lit(size), F.get("_places", i + 1) - p)
        ),
    )
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x)
    return df.withColumn("_repeat_words", total).drop("_runs", "_sorted", "_places")


def judge(docs: DataFrame, text: str = "text", rules: QualityRules = QualityRules()) -> DataFrame:
    """Every row of ``docs`` with its measures, cleaned text and verdict.

    The result has two columns more than the input needs to know about:
    ``doc`` (a struct of all input columns, so no name can clash) and
    ``quality``, a struct of

    * ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines equal
      to an earlier one, blank lines aside), ``n_repeat_words``;
    * ``clean_text``: the text without the lines that failed;
    * ``n_lost_words``: words on those lines;
    * ``base_failed``: too short or too repetitive;
    * ``kept``: the verdict.

    A NULL or empty text has no words and is rejected; its clean text stays
    NULL or empty.  Repeated rows are judged alike, row by row.
    """
    df = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    value = F.coalesce(F.col("doc")[text], F.lit(""))
    df = df.withColumn("_words", words_of(value)).withColumn("_lines", F.split(value, "\n"))
    df = _repeat_words(df, rules.repeat_window)
    df = df.withColumn("_full", F.filter("_lines", lambda x: x.rlike(WORD)))
    # most texts hold nothing that the costlier line rules look for
    df = df.withColumn("_lower", F.lower(value)).withColumn(
        "_suspect", value.rlike(SUSPECT) | _holds_boilerplate(F.col("_lower"))
    )
    df = df.withColumn(
        "_stay",
        F.when(F.col("_suspect"), F.filter("_lines", lambda x: _line_stays(x, rules))).otherwise(
            F.filter("_lines", lambda x: _punctuated(x, rules))
        ),
    )
    df = df.withColumn(
        "_clean",
        F.when(F.size("_stay") == F.size("_lines"), F.col("doc")[text]).otherwise(F.array_join("_stay", "\n")),
    )
    n = F.size("_words").cast("long")
    kept_words = F.when(F.size("_stay") == F.size("_lines"), n).otherwise(
        F.regexp_count("_clean", F.lit(WORD)).cast("long")
    )
    df = df.withColumn("_lost", n - kept_words)
    failed = (n < rules.min_words) | (F.col("_repeat_words") > n * rules.max_repeat_share)
    quality = F.struct(
        n.alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count(value, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        (F.size("_full") - F.size(F.array_distinct("_full"))).cast("long").alias("n_dup_lines"),
        F.col("_repeat_words").alias("n_repeat_words"),
        F.col("_clean").alias("clean_text"),
        F.col("_lost").alias("n_lost_words"),
        failed.alias("base_failed"),
        (~failed & (F.col("_lost") <= n * rules.max_lost_share)).alias("kept"),
    )
    return df.select("doc", quality.alias("quality"))


def clean(docs: DataFrame, text: str = "text", rules: QualityRules = QualityRules()) -> DataFrame:
    """The documents that pass, with their failing lines removed, in the
    columns of ``docs``."""
    # the row number keeps the optimizer from moving the test below the steps
    # that lead to it, where it would repeat each of them many times over
    judged = judge(docs, text, rules).withColumn("_row", F.monotonically_increasing_id())
    judged = judged.where(F.col("quality.kept") & (F.col("_row") >= 0))
    return judged.select(
        *[
            F.col("quality.clean_text").alias(c) if c == text else F.col("doc")[c].alias(c)
            for c in docs.columns
        ]
    )
