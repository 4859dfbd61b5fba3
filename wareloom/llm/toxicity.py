"""Toxicity by the nearest labelled examples.

Texts are compared by the cosine of TF-IDF vectors over the terms that speak for
toxicity.  Terms are words and word beginnings, so inflected forms meet.  The
nearest examples vote with their squared similarity, against one fixed vote for
the share of toxic examples, so a text that resembles no example gets that
share.  Neighbours are exact: examples lie in blocks, every block knows the
largest weight each term has in it, and a search ends when no block left can
hold a nearer example.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareloom.llm.hashing import xxh64
from wareloom.llm.words import LETTERS_DIGITS, Words, chunks, find_words, ranges
from wareloom.session import cut_lineage

#: Letters of the word beginnings that count as terms.
BEGINNINGS = (4, 7)
#: Examples in a block of the index.
BLOCK = 64
#: A term counts if this many examples have it, at least this share of them is
#: toxic, and that is this many standard deviations above the overall share.
MIN_EXAMPLES = 3
MIN_SHARE = 0.75
MIN_DEVIATIONS = 5.0


def find_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and of the beginnings of longer words, and the text
    each belongs to."""
    owner = np.repeat(np.arange(len(words.first) - 1), words.counts())
    letters = np.flatnonzero((words.data & 0xC0) != 0x80)
    letters = np.append(letters, [len(words.data)] * max(BEGINNINGS))
    at = np.searchsorted(letters, words.start)
    terms, owners = [xxh64(words.data, words.start, words.end)], [owner]
    for n in BEGINNINGS:
        longer = np.flatnonzero(letters[at + n] < words.end)
        terms.append(xxh64(words.data, words.start[longer], letters[at[longer] + n], seed=n))
        owners.append(owner[longer])
    return np.concatenate(terms), np.concatenate(owners)


def _counted(terms: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (owner, term), by owner, and how often each occurs."""
    order = np.lexsort((terms, owner))
    terms, owner = terms[order], owner[order]
    new = np.ones(len(terms), bool)
    new[1:] = (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    return terms[first], owner[first], np.diff(np.append(first, len(terms)))


@dataclass
class Examples:
    """Labelled examples as unit vectors, entry after entry, in blocks.

    Example ``i`` has the entries ``first[i]:first[i + 1]`` of ``term`` and
    ``weight``.  ``hashes`` are the known terms in order, ``idf`` their weights;
    ``share`` is the share of toxic ones among all examples."""

    hashes: np.ndarray
    idf: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    first: np.ndarray
    term: np.ndarray
    weight: np.ndarray
    share: float

    def __post_init__(self) -> None:
        # the largest weight of each term in each block, by term
        block = np.repeat(np.arange(len(self.ids)) // BLOCK, np.diff(self.first))
        order = np.lexsort((-self.weight, block, self.term))
        term, block = self.term[order], block[order]
        top = np.ones(len(order), bool)
        top[1:] = (term[1:] != term[:-1]) | (block[1:] != block[:-1])
        self.block, self.most = block[top], self.weight[order][top]
        self.blocks_of = np.searchsorted(term[top], np.arange(len(self.hashes) + 1))
        self.scanned = 0

    def nearest(self, term: np.ndarray, weight: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples with the largest positive cosine to a unit vector,
        nearest first and ties by id, with the cosines."""
        posting = ranges(self.blocks_of[term], self.blocks_of[term + 1])
        by = np.repeat(weight, self.blocks_of[term + 1] - self.blocks_of[term])
        bound = np.bincount(self.block[posting], self.most[posting] * by, minlength=1)
        dense = np.zeros(len(self.hashes))
        dense[term] = weight
        found, cosines = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bound, kind="stable"):
            # a block that might hold an equally near example is read as well
            if bound[block] <= 0 or (len(found) >= k and bound[block] < cosines[k - 1] - 1e-9):
                break
            self.scanned += 1
            a, b = block * BLOCK, min((block + 1) * BLOCK, len(self.ids))
            at = slice(self.first[a], self.first[b])
            near = np.add.reduceat(self.weight[at] * dense[self.term[at]], self.first[a:b] - self.first[a])
            some = np.flatnonzero(near > 0)
            found, cosines = np.append(found, a + some), np.append(cosines, near[some])
            # rounded, so that equal vectors tie whatever the order of their sums
            order = np.lexsort((self.ids[found], -cosines.round(12)))
            found, cosines = found[order][:k], cosines[order][:k]
        return found, cosines

    def vectors(self, words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Texts that have known terms: number, terms and weights."""
        hashes, owner = find_terms(words)
        if not len(self.hashes):
            return
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        known = np.flatnonzero(self.hashes[at] == hashes)
        term, text, times = _counted(at[known], owner[known])
        weight = (1 + np.log(times)) * self.idf[term]
        starts = np.flatnonzero(np.diff(text, prepend=-1))
        for a, b in zip(starts, np.append(starts[1:], len(text))):
            yield int(text[a]), term[a:b], weight[a:b] / np.linalg.norm(weight[a:b])


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, "text"):
            terms, owner, times = _counted(*find_terms(find_words(part.column("text"), LETTERS_DIGITS, lower=True)))
            at = np.searchsorted(owner, np.arange(part.num_rows + 1)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(at), pa.array(v)) for v in (terms.view(np.int64), times.astype(np.int32))]
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("label"), part.column("digest"), *lists], ["id", "label", "digest", "terms", "times"])


def learn(
    docs: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", text: str = "text", max_examples: int = 20_000
) -> Examples:
    """Index the documents to which ``labels`` (``key``, ``label`` 0 or 1) gives
    a label.

    At most ``max_examples`` labelled rows, those with the smallest hashes of
    their ids, become examples; that bounds the index, which every task gets.
    Equal texts with equal labels are one example.  Other labels and labels of
    unknown documents are ignored.  Terms are counted and chosen as Spark jobs;
    the driver gets the chosen terms and the examples' weights for them."""
    chosen = (
        labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
        .select(F.col(key).alias("id"), F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(max_examples)
    )
    texts = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts = texts.join(F.broadcast(chosen), "id").withColumn("digest", F.sha2("text", 256))
    id_type = texts.schema["id"].dataType.simpleString()
    counted = cut_lineage(
        texts.select("id", "label", "digest", "text").mapInArrow(
            _term_counts, f"id {id_type}, label int, digest string, terms array<long>, times array<int>"
        )
    )
    one_each = counted.groupBy("digest", "label").agg(F.min(F.struct("id", "terms", "times")).alias("one")).select("label", "one.*")
    examples = cut_lineage(one_each)
    n, toxic = examples.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    share = toxic / n if n else 0.0
    entries = examples.select("id", "label", F.explode(F.arrays_zip("terms", "times")).alias("e")).select("id", "label", "e.terms", "e.times")
    spread = max(share * (1 - share), 1e-12)
    of_term = entries.groupBy("terms").agg(F.count("*").alias("n"), F.sum("label").alias("toxic"))
    above = (F.col("toxic") - F.col("n") * share) / F.sqrt(F.col("n") * spread)
    speaks = (F.col("n") >= MIN_EXAMPLES) & (F.col("toxic") >= F.col("n") * MIN_SHARE) & (above >= MIN_DEVIATIONS)
    terms = cut_lineage(of_term.where(speaks).select("terms", "n"))
    known = terms.toPandas()
    rows = entries.join(F.broadcast(terms.select("terms")), "terms").toPandas()

    hashes = known["terms"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    hashes, idf = hashes[order], np.log((1 + n) / (1 + known["n"].to_numpy(float)[order])) + 1
    term = np.searchsorted(hashes, rows["terms"].to_numpy(np.int64).view(np.uint64))
    weight = (1 + np.log(rows["times"].to_numpy(float))) * idf[term]
    # an id has two examples if it has two labels or two texts; they count as one more
    ids, owner = np.unique(rows["id"].to_numpy(), return_inverse=True)
    return _in_blocks(hashes, idf, ids, rows["label"].to_numpy(), owner, term, weight, share)


def _in_blocks(hashes, idf, ids, label, owner, term, weight, share) -> Examples:
    """Examples with the same strongest term side by side, so that the largest
    weights in a block are close to those of its examples."""
    both = owner * 2 + label
    numbers, owner = np.unique(both, return_inverse=True)
    norm = np.sqrt(np.bincount(owner, weight**2, minlength=len(numbers)))
    weight = weight / norm[owner]
    order = np.lexsort((term, -weight, owner))
    strongest = term[order][np.searchsorted(owner[order], np.arange(len(numbers)))] if len(numbers) else numbers
    place = np.empty(len(numbers), np.int64)
    place[np.lexsort((numbers, strongest))] = np.arange(len(numbers))
    order = np.lexsort((term, place[owner]))
    at = np.searchsorted(place[owner][order], np.arange(len(numbers) + 1))
    back = np.argsort(place)
    return Examples(hashes, idf, ids[numbers[back] // 2], numbers[back] % 2, at, term[order], weight[order], share)


NEIGHBOURS = "array<struct<id:string,similarity:double,label:int>>"


def score(docs: DataFrame, examples: Examples, key: str = "doc_id", text: str = "text", k: int = 20, prior: float = 0.2) -> DataFrame:
    """(``key``, ``score``, ``neighbours``) per row of ``docs``.

    ``score`` is the chance, from 0 to 1, that the text is toxic: the share of
    toxic ones among its ``k`` nearest examples, weighted by squared cosine, and
    the overall share with weight ``prior``.  ``neighbours`` are the examples
    that voted, as evidence.  NULL and empty texts and texts without a known term
    have none and get the overall share; texts may have any length, repeated rows
    score alike, and other columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("id", pa.string()), ("similarity", pa.float64()), ("label", pa.int32())]))
        for batch in batches:
            for part in chunks(batch, "text"):
                scores = np.full(part.num_rows, examples.share)
                votes: list[list[dict]] = [[] for _ in range(part.num_rows)]
                for i, term, weight in examples.vectors(find_words(part.column("text"), LETTERS_DIGITS, lower=True)):
                    near, cosine = examples.nearest(term, weight, k)
                    label = examples.labels[near]
                    scores[i] = (prior * examples.share + cosine**2 @ label) / (prior + cosine @ cosine)
                    votes[i] = [
                        {"id": str(e), "similarity": min(c, 1.0), "label": v}
                        for e, c, v in zip(examples.ids[near].tolist(), cosine.tolist(), label.tolist())
                    ]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(scores), pa.array(votes, kind)], ["id", "score", "neighbours"]
                )

    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {id_type}, score double, neighbours {NEIGHBOURS}").withColumnRenamed("id", key)
