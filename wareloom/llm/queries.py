"""Jobs over a folder of tables: each applies one operator of this subpackage
to its whole table and returns a digest of the result per row."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareloom.llm import (
    licence_scan,
    merkle,
    pieces,
    prefix_trie,
    quality_ranking,
    quality_rules,
    repeated_bytes,
    repeated_words,
    simhash,
    source_mixing,
    token_files,
    toxicity,
    vector_forest,
)
from wareloom.session import fresh_path, read_table

#: Shares of the sources in a mix, dealt in turn in code-point order.
SOURCE_WEIGHTS = (5, 2, 1)
CAPITALS = string.ascii_uppercase


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the line-first quality rules per document."""
    judged = quality_rules.judge(read_table(spark, folder, "documents").select("doc_id", "text"))
    return judged.select(
        "doc.doc_id",
        "quality.n_words",
        "quality.word_chars",
        "quality.n_symbols",
        "quality.n_dup_lines",
        "quality.n_repeat_words",
        "quality.n_lost_words",
        "quality.base_failed",
        "quality.kept",
    )


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from each document when the sources are mixed to 150% of
    the corpus with no source taken more than twice."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    plan = source_mixing.plan_mix(docs, F.size(quality_rules.words_of(F.col("text"))), SOURCE_WEIGHTS, 1.5, 2.0)
    return plan.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def rank_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score per document, learnt from four fifths of the labels;
    documents of the last fifth are marked as held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    labels = read_table(spark, folder, "labels").where(~held_out).select("doc_id", "quality")
    model = quality_ranking.train(quality_ranking.measure(docs).join(labels, "doc_id"), label="quality")
    scored = quality_ranking.score(docs, model, at_threshold=0.3).select("doc.doc_id", "score")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document's 4-word shingles and the group of
    fingerprints within 4 bits of each other that it belongs to."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return simhash.near_duplicates(docs, shingle=4, most=4).withColumnRenamed("component", "component_id")


def scan_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names and notices in each document: how many names, where the
    first and last begin, and which licences they point to."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = licence_scan.scan(docs)
    names = F.filter("places", lambda p: p["template"] < len(licence_scan.NAMES))
    labels = lambda places: F.array_join(F.sort_array(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    return found.select("doc_id", "n_words", "places", names.alias("names")).select(
        "doc_id",
        "n_words",
        F.size("names").cast("long").alias("n_base"),
        F.array_min(F.transform("names", lambda p: p["word"])).alias("first_word"),
        F.array_max(F.transform("names", lambda p: p["word"])).alias("last_word"),
        labels("names").alias("base_labels"),
        labels("places").alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["similarity"])), F.lit(0.0)).alias("score"),
    )


def write_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as files of token ids and read back where each
    document lies in them, with a checksum of its ids."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    target = fresh_path(spark, "tokens")
    token_files.write_tokens(docs, target, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return token_files.read_tokens(spark, target)


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document as pieces and decode it again: the number of
    pieces, a checksum of their ids, and whether the text came back."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    back = pieces.decode(pieces.encode(docs, model), model)
    return back.select(
        "doc_id",
        F.size("pieces").cast("long").alias("n_pieces"),
        F.xxhash64("pieces").alias("pieces_hash"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("same_text"),
    )


def remove_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 50-byte strings that start in
    an earlier one."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    left = repeated_bytes.remove_repeated(docs, 50, keep_text=False)
    return left.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept_sha256")


def remove_repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 35-word windows that start
    anywhere else."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    left = repeated_words.remove_repeated(docs, 35, keep_text=False)
    return left.select(F.col("id").alias("doc_id"), "n_words", "n_removed", "kept_sha256")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors, by inner product, of every twentieth one."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    found = vector_forest.nearest(vectors.where("vec_id % 20 = 0"), vectors, 20, "vec_id", "embedding")
    return found.select("query_id", "rank", F.col("neighbour").alias("vec_id"), "score")


def trace_conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix trie of conversations of which every twenty share their first
    turns: up to three of them, by a checksum of the id, come from the first of
    the twenty."""
    turns = read_table(spark, folder, "conversations").select("conv_id", "turn", "role", "text")
    conv = F.col("conv")
    return prefix_trie.build_trie(
        turns,
        base=conv - conv % 20,
        head=F.crc32(conv.cast("string")) % 4,
        size=F.regexp_count("text", F.lit(quality_rules.WORD)),
    )


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Digests that tie every document to one root, and a trial of them: a third
    of the documents is read again with its capital letters in lower case, which
    the root must show."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "lang", "n_chars", "text")
    digest = lambda text: merkle.digest_of_fields(*[F.col(c) for c in ["doc_id", "source", "lang", "n_chars"]], text)
    again = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.translate("text", CAPITALS, CAPITALS.lower())).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "lang", digest(F.col("text")).alias("leaf"), digest(again).alias("leaf_again"))
    found = merkle.manifest(leaves, "lang", "doc_id")
    return found.select(
        "row.doc_id",
        "row.leaf",
        F.col("group_root").alias("subroot"),
        "root",
        merkle.path_digest(F.col("path")).alias("proof_sha256"),
        merkle.fold(F.col("row.leaf_again"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def rate_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learnt from two thirds of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, folder, "labels").where(~held_out).select("doc_id", "toxic")
    scored = toxicity.score(docs, toxicity.learn(docs, labels, "toxic"))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
