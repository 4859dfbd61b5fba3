"""Nested documents as JSON: one document per line, or one top-level array.

Documents are always read with a declared schema (never inferred) and
written with NULL fields kept, so a NULL note stays ``null`` and an empty
list stays ``[]`` on a round trip.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_documents(
    spark: SparkSession, path: str, schema: StructType | str, array_file: bool = False
) -> DataFrame:
    """Read JSON documents with ``schema``.

    JSON Lines (the default) splits across tasks; ``array_file=True`` reads
    files holding one top-level array of documents (one task per file).
    A malformed document fails the read.
    """
    return (
        spark.read.schema(schema)
        .option("multiLine", array_file)
        .option("mode", "FAILFAST")
        .option("dateFormat", "yyyy-MM-dd")
        .json(path)
    )


def write_documents(docs: DataFrame, path: str, array_file: bool = False) -> None:
    """Write documents with NULL fields kept to a new ``path``: one per line, or
    with ``array_file=True`` as one top-level array in each file.

    An array is written line by line, so no partition is gathered in memory."""
    options = {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}
    if not array_file:
        docs.write.mode("errorifexists").options(**options).json(path)
        return
    lines = docs.select(F.to_json(F.struct(*[F.col(f"`{c}`") for c in docs.columns]), options).alias("value"))
    # a file has to hold its whole partition to be one array
    lines.mapInArrow(_as_array, "value string").write.mode("errorifexists").option("maxRecordsPerFile", 0).text(path)


def _as_array(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines of one JSON array with an element on each line of ``batches``."""

    def line(text: str) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([text])], ["value"])

    yield line("[")
    before = ""
    for batch in batches:
        elements = batch.column(0)
        if len(elements):
            first = pc.binary_join_element_wise(before, elements.slice(0, 1), "")
            rest = pc.binary_join_element_wise(",", elements.slice(1), "")
            yield pa.RecordBatch.from_arrays([pa.concat_arrays([first, rest])], ["value"])
            before = ","
    yield line("]")
