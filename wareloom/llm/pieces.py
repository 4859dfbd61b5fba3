"""Encoding texts as the pieces of a SentencePiece model, and back.

An Aho-Corasick automaton over all pieces reads a text once.  At each
character it follows its output links to every piece that ends there, and the
best score of the text up to that character is relaxed over them: Viterbi's
algorithm without a second look at the text.  Characters that no piece covers
become the pieces of their UTF-8 bytes, so decoding gives the text back.

For a unigram model this is the segmentation that the model defines.  A BPE
model has the ranks of its merges in place of scores; they are first turned into
estimated log-probabilities.  The best segmentation then differs from the order
of merges, but takes no more pieces and decodes to the same text.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from wareloom.llm.remembered import Remembered
from wareloom.llm.words import LETTERS_DIGITS, chunks, joined, ranges

SPACE = "▁"  # stands for a space in a piece
TEXT_CHUNK = 4 << 20
#: ASCII letters and all bytes of characters beyond ASCII.
WORD_BYTES = LETTERS_DIGITS & ~np.isin(np.arange(256), np.arange(48, 58))
#: Ranks over which pieces of a BPE model are about equally frequent: early merges
#: mostly end up inside later ones.
FLAT_RANKS = 100


def log_probabilities(scores: dict[str, tuple[int, float]]) -> dict[str, tuple[int, float]]:
    """Pieces with their (id, score), with log-probabilities in place of merge
    ranks.  Scores that are whole numbers of at most zero are ranks, negated;
    pieces are merged in order of frequency, which by the law of Zipf and
    Mandelbrot falls with the rank.  Other scores stay as they are."""
    if not all(s <= 0 and float(s).is_integer() for _, s in scores.values()):
        return scores
    total = np.log(sum(1 / (FLAT_RANKS - s) for _, s in scores.values()) or 1.0)
    return {piece: (i, float(-np.log(FLAT_RANKS - s) - total)) for piece, (i, s) in scores.items()}


class PieceModel:
    """Pieces and scores of a model file that needs no normalization beyond
    the marking of spaces."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        self.bytes = np.zeros(256, np.int32)
        texts, scores = [], {}
        for i in range(len(model)):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
                texts.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                texts.append(b"")
            else:
                scores[piece] = (i, model.get_score(i))
                texts.append(piece.replace(SPACE, " ").encode())
        self.load(log_probabilities(scores))
        ends = np.cumsum([len(t) for t in texts])
        self.text = np.frombuffer(b"".join(texts), np.uint8)
        self.text_end = ends
        self.text_start = ends - [len(t) for t in texts]
        self.seen = Remembered(lambda units: [self.best(u.decode()) for u in units], np.dtype("<i4"))

    def load(self, scores: dict[str, tuple[int, float]]) -> None:
        """Build the automaton over pieces with their (id, score)."""
        self.automaton = ahocorasick.Automaton()
        for piece, (i, score) in scores.items():
            self.automaton.add_word(piece, (len(piece), i, score))
        self.automaton.make_automaton()
        # a character without a piece is worse than any way around it
        self.uncovered = min((s for _, s in scores.values()), default=0.0) - 10.0
        #: Whether a space or line feed after another character always begins a piece.
        self.splits = not any(SPACE in p.lstrip(SPACE) or "\n" in p for p in scores)
        # marks that no piece holds right after an ASCII letter or a character beyond ASCII
        after = {b for p in scores for a, b in zip(p, p[1:]) if a != SPACE and (a.isalpha() or a > "\x7f")}
        self.closing = np.isin(np.arange(256), [ord(c) for c in ".,;:!?)]}" if c not in after])

    def best(self, text: str) -> list[int]:
        """Ids of the best-scoring segmentation of ``text``; of equal ones,
        the one whose last piece is longest, and so on backwards."""
        marked = text.replace(SPACE, "\0").replace(" ", SPACE)
        n = len(marked)
        score = [0.0] + [0.0] * n
        piece: list[tuple[int, int] | None] = [None] * (n + 1)
        done = 0  # places whose best score is final

        def settle(to: int) -> None:
            for p in range(done + 1, to + 1):
                if piece[p] is None:
                    score[p] = score[p - 1] + self.uncovered
                    piece[p] = (1, -1)

        for last, (size, i, own) in self.automaton.iter(marked):
            end = last + 1
            if end - 1 > done:
                if end - 1 > done + 1 or piece[end - 1] is None:
                    settle(end - 1)
                done = end - 1
            total = score[end - size] + own
            if piece[end] is None or total > score[end] or (total == score[end] and size > piece[end][0]):
                score[end] = total
                piece[end] = (size, i)
        settle(n)
        out: list[int] = []
        at = n
        while at:
            size, i = piece[at]
            if i >= 0:
                out.append(i)
            else:
                out.extend(int(self.bytes[b]) for b in reversed(text[at - 1].encode()))
            at -= size
        return out[::-1]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Lists of ids.  A text that is not empty gets a space in front."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        empty = pc.equal(pc.binary_length(texts), 0)
        spaced = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string()))
        data, text = joined(pc.if_else(empty, texts, spaced))
        begin = np.zeros(len(data) + 1, bool)
        begin[text] = True
        begin[text[1:] - 1] = True  # the line feed that joined() puts after each text
        if self.splits:
            for mark in (32, 10):
                here = data == mark
                here[1:] &= ~(data[:-1] == mark)
                begin[:-1] |= here
        begin[1:-1] |= WORD_BYTES[data[:-1]] & self.closing[data[1:]]
        edges = np.flatnonzero(begin)
        ids, sizes = self.seen.encode(data, edges)
        own = np.ones(len(sizes), bool)
        own[np.searchsorted(edges, text[1:] - 1)] = False
        ids = ids[np.repeat(own, sizes)]
        total = np.concatenate([[0], np.cumsum(np.where(own, sizes, 0))])
        return pa.LargeListArray.from_arrays(pa.array(total[np.searchsorted(edges, text)]), pa.array(ids))

    def decode(self, lists: pa.Array) -> pa.Array:
        """The texts of lists of ids, without the space in front."""
        ids = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
        sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        start, end = self.text_start[ids], self.text_end[ids]
        data = self.text[ranges(start, end)]
        total = np.concatenate([[0], np.cumsum(end - start)])
        edges = total[np.concatenate([[0], np.cumsum(sizes)])].astype(np.int64)
        raw = data.tobytes()
        out = []
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            out.append(raw[a + (raw[a : a + 1] == b" " and b > a) : b].decode(errors="replace"))
        return pa.array(out, pa.string())


_MODELS: dict[str, PieceModel] = {}


def _model(path: str) -> PieceModel:
    """One model for each worker process, kept between tasks."""
    if path not in _MODELS:
        _MODELS[path] = PieceModel(path)
    return _MODELS[path]


def _packed(df: DataFrame, column: str) -> DataFrame:
    """``df`` as one struct column ``doc`` beside the column to work on."""
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("doc"), F.col(f"`{column}`").alias("value"))


def _with(result: DataFrame, df: DataFrame, value: str, name: str) -> DataFrame:
    """The columns of ``df`` out of ``doc``, and ``value`` as column ``name`` in
    place of one that has this name already."""
    kept = [F.col("doc")[c].alias(c) for c in df.columns if c.lower() != name.lower()]
    return result.select(*kept, F.col(value).alias(name))


def encode(docs: DataFrame, model: str, text: str = "text", pieces: str = "pieces") -> DataFrame:
    """``docs`` with the ids of each text in the column ``pieces``, which takes
    the place of a column that has this name already.

    NULL and empty texts have no ids, an empty table gives an empty one, and
    repeated rows are encoded alike.  Very long texts are encoded whole."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "value", TEXT_CHUNK):
                ids = _model(model).encode(part.column("value"))
                yield pa.RecordBatch.from_arrays([part.column("doc"), ids.cast(pa.list_(pa.int32()))], ["doc", "ids"])

    rows = _packed(docs, text)
    coded = rows.mapInArrow(run, f"doc {rows.schema['doc'].dataType.simpleString()}, ids array<int>")
    return _with(coded, docs, "ids", pieces)


def decode(coded: DataFrame, model: str, pieces: str = "pieces", text: str = "decoded") -> DataFrame:
    """``coded`` with the text of each list of ids in the column ``text``, which
    takes the place of a column that has this name already.  A NULL or empty list
    gives an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(1, batch.num_rows * TEXT_CHUNK // max(1, batch.nbytes))
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc"), _model(model).decode(part.column("value"))], ["doc", "text"]
                )

    rows = _packed(coded, pieces)
    out = rows.mapInArrow(run, f"doc {rows.schema['doc'].dataType.simpleString()}, text string")
    return _with(out, coded, "text", text)
