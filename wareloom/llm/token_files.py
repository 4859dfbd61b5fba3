"""Token ids of a corpus as Arrow files of equal-length sequences.

The documents of a corpus are tokenized in the order of their keys and laid
end to end.  Each file holds whole documents, cut into sequences of one
length: a column of fixed-size lists of ids and one of masks, which are false
where the last sequence is filled up.  The arrays are not compressed, so a
reader that maps a file gets any sequence without copying it.  The schema's
metadata says which documents the file holds and where each ends.

Files are written and read through Spark alone, so any file system that Spark
reaches will do, and a lost executor's files are written again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wareloom.llm.remembered import Remembered
from wareloom.llm.words import LOWER, chunks, find_words, single_spaced
from wareloom.session import cut_lineage

#: An Arrow file ends with these bytes; Spark's text sink adds them as the end
#: of the file's only line, which makes it a writer of binary files.
ARROW_END = "ARROW1"
TEXT_CHUNK = 8 << 20
ASCII_LETTERS = np.isin(np.arange(256), np.frombuffer((ascii_lowercase + ascii_uppercase).encode(), np.uint8))
#: Marks that never belong to the letter before them.
CLOSING = np.isin(np.arange(256), np.frombuffer(b".,;:!?)]}", np.uint8))


class WordEncoder:
    """Encodes texts word by word, for a byte-level BPE tokenizer that lower-cases
    and never joins letters with anything else.

    Most words are plain letters.  Those skip the tokenizer's normalizing and
    splitting, which would leave them whole, and go to its merges at once."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.merges = self.tokenizer.model
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.seen = Remembered(self._encode_new, self.dtype)
        # the printable character that stands for each byte
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in shown]
        self.shown = dict(zip(shown, shown)) | {b: 256 + i for i, b in enumerate(rest)}

    def _encode_new(self, words: list[bytes]) -> list[list[int]]:
        out: list[list[int]] = []
        other = []
        for i, word in enumerate(words):
            text = word.decode().rstrip(" ")
            plain = text.isascii()
            # beyond these letters, changing case can depend on the neighbours
            if not plain and max(text) < "\u0130":
                text, plain = normalize("NFC", text), True
            if plain and text.isalpha():
                bytewise = text.lower().encode().decode("latin-1").translate(self.shown)
                out.append([t.id for t in self.merges.tokenize(bytewise)])
            else:
                other.append(i)
                out.append([])
        texts = [words[i].decode().rstrip(" ") for i in other]
        for i, found in zip(other, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            out[i] = found.ids
        return out

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and how many each has."""
        words = single_spaced(find_words(texts))
        data = words.data
        begin = np.zeros(len(data) + 1, bool)
        begin[words.start] = begin[-1] = True
        if b"<|" not in data.tobytes():  # else it may hold special tokens, which are taken as they are
            data = LOWER[data]
            begin[1:-1] |= ASCII_LETTERS[data[:-1]] & CLOSING[data[1:]]
        edges = np.flatnonzero(begin)
        ids, sizes = self.seen.encode(data, edges)
        return ids, np.diff(np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(edges, words.text)])


_ENCODERS: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    """One encoder for each worker process, kept between tasks."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def pack(ids: np.ndarray, keys: np.ndarray, ends: np.ndarray, length: int, place: tuple[int, int]) -> bytes:
    """An Arrow file of the documents ``keys``, whose ids end at ``ends``."""
    rows = -(-len(ids) // length)
    full = np.zeros(rows * length, ids.dtype)
    full[: len(ids)] = ids
    lists = [
        pa.FixedSizeListArray.from_arrays(pa.array(full), length),
        pa.FixedSizeListArray.from_arrays(pa.array(np.arange(rows * length) < len(ids)), length),
    ]
    about = {
        "keys": keys.astype("<i8").tobytes(),
        "ends": ends.astype("<i8").tobytes(),
        "place": np.array(place, "<i8").tobytes(),
    }
    schema = pa.schema([("tokens", lists[0].type), ("mask", lists[1].type)], about)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, schema) as file:
        file.write_batch(pa.record_batch(lists, schema=schema))
    return sink.getvalue().to_pybytes()


def unpack(data: bytes | pa.Buffer) -> tuple[np.ndarray, np.ndarray, np.ndarray, tuple[int, int]]:
    """Ids, keys, ends and place as given to :func:`pack`; ids are not copied."""
    file = pa.ipc.open_file(pa.BufferReader(data))
    about = {k: np.frombuffer(v, "<i8") for k, v in file.schema.metadata.items()}
    ids = file.get_batch(0).column("tokens").flatten().to_numpy()
    ends = about[b"ends"]
    return ids[: ends[-1]], about[b"keys"], ends, tuple(about[b"place"].tolist())


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    length: int = 2048,
    file_tokens: int = 8 << 20,
    key: str = "doc_id",
    text: str = "text",
) -> None:
    """Write the ids of ``docs`` to new Arrow files in ``folder``, in ascending
    order of their integer ``key``, with ``end_id`` after each document.

    A file is closed at the first document that brings it to ``file_tokens``
    ids.  ``tokenizer`` is a JSON file of the tokenizers library whose tokens
    never span white space.  A NULL or empty text is the end id alone; rows
    with equal keys are all written, in any order; rows without a key are
    left out.  An empty table writes no file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = _encoder(tokenizer), TaskContext.get().partitionId(), 0
        ids, sizes, keys, total = [], [], [], 0

        def close() -> pa.RecordBatch:
            data = pack(np.concatenate(ids), np.concatenate(keys), np.cumsum(np.concatenate(sizes)), length, (part, number))
            if data[-len(ARROW_END) :] != ARROW_END.encode():
                raise ValueError("an Arrow file must end with its mark")
            return pa.RecordBatch.from_arrays([pa.array([data[: -len(ARROW_END)]], pa.binary())], ["value"])

        for batch in batches:
            for rows in chunks(batch, "text", min(TEXT_CHUNK, file_tokens)):
                some, size = encoder.encode(rows.column("text"))
                ended = np.full(len(some) + len(size), end_id, encoder.dtype)
                ended[np.delete(np.arange(len(ended)), np.cumsum(size + 1) - 1)] = some
                ids.append(ended)
                sizes.append(size + 1)
                keys.append(rows.column("id").to_numpy())
                total += len(ended)
                if total >= file_tokens:
                    yield close()
                    number += 1
                    ids, sizes, keys, total = [], [], [], 0
        if total:
            yield close()

    ordered = (
        docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
        .where("id is not null")
        .repartitionByRange("id")
        .sortWithinPartitions("id")
    )
    files = ordered.mapInArrow(run, "value binary").select(F.col("value").cast("string").alias("value"))
    files.write.option("lineSep", ARROW_END).option("maxRecordsPerFile", 1).text(folder)


def read_tokens(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """(``key``, ``start``, ``n_tokens``, ``ids_crc32``) per document in the
    files of ``folder``: the ids of all documents before it, its own ids with
    the end id, and the CRC-32 of these as little-endian unsigned integers of
    32 bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                ids, keys, ends, (part, number) = unpack(content.as_buffer())
                begins = np.concatenate([[0], ends[:-1]])
                crc = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(begins.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(keys), part)),
                        pa.array(np.full(len(keys), number)),
                        pa.array(keys),
                        pa.array(begins),
                        pa.array(ends - begins),
                        pa.array(crc, pa.int64()),
                    ],
                    ["part", "number", "id", "at", "n_tokens", "crc"],
                )

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content")
    docs = cut_lineage(
        files.mapInArrow(run, "part long, number long, id long, at long, n_tokens long, crc long")
    )
    # ids before each file: of earlier parts (one row a part), then of earlier files of its part
    sizes = docs.groupBy("part", "number").agg(F.sum("n_tokens").alias("size"))
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size"))
    before = lambda w: F.coalesce(F.sum("size").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("part", before(Window.orderBy("part")).alias("of_parts"))
    sizes = sizes.select("part", "number", before(Window.partitionBy("part").orderBy("number")).alias("of_files"))
    return (
        docs.join(sizes.join(parts, "part"), ["part", "number"])
        .select(
            F.col("id").alias(key),
            (F.col("of_parts") + F.col("of_files") + F.col("at")).alias("start"),
            "n_tokens",
            F.col("crc").alias("ids_crc32"),
        )
    )
