"""From raw documents to encoded training text, stage by stage.

Each stage takes the session, the documents that the stage before kept and the
folder of input tables.  All but the last return the columns of the documents
they were given.  ``run`` applies them in order to the table ``documents`` and
writes what each returns to the session's shared folder before going on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareloom.llm import pieces, quality_rules, repeated_bytes, simhash, source_mixing
from wareloom.llm.queries import SOURCE_WEIGHTS
from wareloom.session import cut_lineage, read_table


def _with_text(docs: DataFrame, text) -> DataFrame:
    """``docs`` with a changed text and its length."""
    return docs.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop bad lines, then documents that are too short, too repetitive or
    lost too much; NULL and empty texts go."""
    return _with_text(quality_rules.clean(docs), F.col("text"))


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, a number that tells different documents apart even
    if they share an id or have none.  It follows the ids from 0 up to 2**42;
    documents with other ids or none come after, in no particular order."""
    doc_id = F.col("doc_id").cast("long")
    listed = (doc_id >= 0) & (doc_id < 2**42)
    by_id = doc_id * 2**20 + F.pmod(F.xxhash64("text"), F.lit(2**20))
    return docs.withColumn("_row", F.when(listed, by_id).otherwise(F.pmod(F.xxhash64("doc_id", "text"), F.lit(2**62)) + 2**62))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Different texts under one id, or without an id, are documents of their own."""
    numbered = _numbered(docs)
    groups = simhash.near_duplicates(numbered, shingle=4, most=4, key="_row")
    first = groups.where("_row = component").select("_row")
    return numbered.join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 bytes or more that an earlier document has, and drop
    documents of which nothing is left."""
    numbered = _numbered(docs)
    left = repeated_bytes.remove_repeated(numbered, 50, key="_row").select(F.col("id").alias("_row"), "kept").where("kept != ''")
    return _with_text(numbered.join(left.dropDuplicates(["_row"]), "_row"), F.col("kept")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out documents so that the sources come near their
    weights, with 150% of the words and no document more than twice."""
    return source_mixing.mix(docs, F.size(quality_rules.words_of(F.col("text"))), SOURCE_WEIGHTS, 1.5, 2.0)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the piece ids of each text."""
    return pieces.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The encoded documents of ``folder`` after all stages."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder))
    return docs
