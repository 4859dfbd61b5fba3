"""Tables that grow by deliveries, each of which counts wholly or not at all.

A delivery appends rows to any number of tables, then is finished by one
empty marker file.  Readers see the rows of finished deliveries only, so a
run that stopped half-way leaves nothing behind that counts, and can be run
again.  Tables are split into folders by a part (a month, a range of ids), and
a reader names the parts it needs; other folders are not even listed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wareloom.session import create_empty_file, folder_names


class Deliveries:
    """The tables below ``path``.  ``key`` names the delivery about to be made;
    without one it gets a name of its own."""

    def __init__(self, spark: SparkSession, path: str, key: str | None = None):
        self.spark, self.path = spark, path.rstrip("/")
        # marker names: running number, key, largest id given out, attempt
        self.finished = [name.split("~") for name in sorted(folder_names(spark, f"{self.path}/finished"))]
        self.attempt = f"a{uuid.uuid4().hex[:12]}"
        self.key = key or self.attempt

    @property
    def is_finished(self) -> bool:
        """Whether a delivery of this key was finished before."""
        return any(key == self.key for _, key, _, _ in self.finished)

    @property
    def last_id(self) -> int:
        """The largest id that finished deliveries gave out."""
        return int(self.finished[-1][2]) if self.finished else 0

    @property
    def last_attempt(self) -> str | None:
        return self.finished[-1][3] if self.finished else None

    def add(self, table: str, rows: DataFrame, part: Column | None = None) -> None:
        """Append ``rows`` to ``table`` in the folder of their part."""
        rows.withColumn("part", F.lit(0) if part is None else part).withColumn(
            "attempt", F.lit(self.attempt)
        ).write.mode("append").partitionBy("part", "attempt").parquet(f"{self.path}/{table}")

    def read(
        self, table: str, schema: StructType | str, parts: Iterable[int] | None = None, attempts: Iterable[str] | None = None
    ) -> DataFrame:
        """Rows of ``table`` that finished deliveries (or those of
        ``attempts``) added, of all parts or the given ones."""
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        base = f"{self.path}/{table}"
        wanted = None if parts is None else {f"part={p}" for p in parts}
        found = [
            f"{base}/{name}"
            for name in folder_names(self.spark, base)
            if name.startswith("part=") and (wanted is None or name in wanted)
        ]
        counted = [a for *_, a in self.finished] if attempts is None else list(attempts)
        if not found or not counted:
            return self.spark.createDataFrame([], schema)
        stored = StructType(list(schema)).add("part", "long").add("attempt", "string")
        rows = self.spark.read.schema(stored).option("basePath", base).parquet(*found)
        return rows.where(F.col("attempt").isin(counted)).select(*schema.names)

    def held(self, schema: StructType | str) -> DataFrame:
        """Rows that the last finished delivery kept back."""
        last = [self.last_attempt] if self.finished else []
        return self.read("held", schema, attempts=last)

    def hold_newest_day(self, rows: DataFrame, time: str) -> DataFrame:
        """Keep back the rows of the newest day of ``time``, of which more may
        come, and return the others."""
        day = F.to_date(time)
        newest = F.coalesce(day == F.lit(rows.agg(F.max(day)).first()[0]), F.lit(False))
        self.add("held", rows.where(newest))
        return rows.where(~newest)

    def finish(self, last_id: int | None = None) -> None:
        """Let the delivery count from now on."""
        last_id = self.last_id if last_id is None else last_id
        create_empty_file(
            self.spark, f"{self.path}/finished/{len(self.finished):08d}~{self.key}~{last_id}~{self.attempt}"
        )
