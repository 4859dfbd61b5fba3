"""Token files against the tokenizer library, and their random access."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from wareloom.llm.token_files import pack, read_tokens, unpack, write_tokens


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_round_trip(spark, path, tmp_path, data_root):
    texts = [None, "", " \n ", "It's é é  x y <|endoftext|>z #2!", "à\ńb \x0b c\x1cd", "w " * 30_000]
    texts += ["Don't, you'LL (see) É,è e\u0301,\u0301 ß. İx Σας ǅ ﬁ x\u00b5 \u00b5 <|ENDOFTEXT|> a=\u0338 ½3x 12,5 ªº", "THE <|startoftext|>. End!?"]
    real = [r.text for r in spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).select("text").collect()]
    texts += real[:150]
    rows = [(3 * i - 5, t, "k") for i, t in enumerate(texts)] + [(None, "lost", "k")]
    df = spark.createDataFrame(rows[::-1], "doc_id long, text string, id string").repartition(3)
    folder = str(tmp_path / "tokens")
    write_tokens(df, folder, path, 2, length=64, file_tokens=5000)
    assert len([f for f in os.listdir(folder) if f.startswith("part-")]) > 3
    got = sorted(map(tuple, read_tokens(spark, folder).collect()))
    library, start, want = Tokenizer.from_file(path), 0, []
    for i, t in enumerate(texts):
        ids = np.array([*library.encode(t or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((3 * i - 5, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert got == want


def test_sequences_are_views():
    ids = np.arange(10, dtype="<u2")
    data = pa.py_buffer(pack(ids, np.array([7, 9]), np.array([4, 10]), 4, (1, 2)))
    back, keys, ends, place = unpack(data)
    assert back.tolist() == ids.tolist() and keys.tolist() == [7, 9] and ends.tolist() == [4, 10] and place == (1, 2)
    assert data.address <= back.ctypes.data < data.address + data.size
    batch = pa.ipc.open_file(pa.BufferReader(data)).get_batch(0)
    assert batch.column("tokens")[1].as_py() == [4, 5, 6, 7] and batch.column("mask")[2].as_py() == [True, True, False, False]


def test_empty_table(spark, path, tmp_path):
    folder = str(tmp_path / "none")
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), folder, path, 2)
    assert read_tokens(spark, folder).count() == 0
