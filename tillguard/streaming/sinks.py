"""Replay-safe sinks for streaming queries.

``foreachBatch`` writes each micro-batch into its own ``batch_id=<n>``
folder with overwrite.  If a batch is replayed after a failure, its folder
-- written by an earlier attempt of the same stream -- is replaced, so
output is exactly once even though the write itself is not transactional.
Nothing outside the stream's own batch folders is ever replaced.

A ``BatchTable`` keeps one row per key over all batches: the sum of its partial
counts, or its latest version where each batch holds the keys whose values changed.
Every 16th batch the folders of the last 16 are merged into one, every 256th batch the
last 16 merged folders, and so on. Reading N batches so takes about 15 log16(N)
folders, and a row is rewritten log16(N) times. What a merged folder covers follows
from its name, so a replay writes the same folder again; until it is complete, the
folders it was made of are read instead. Merged batches stay where they are."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


#: Folders that are merged into one.
MERGE = 16


def _on_storage(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def _exists(spark: SparkSession, path: str) -> bool:
    store, place = _on_storage(spark, path)
    return store.exists(place)


@dataclass(frozen=True)
class BatchTable:
    """One row per key over the batches under ``path``. ``schema`` includes
    ``batch_id``; ``latest`` takes each key's last version instead of sums."""

    path: str
    schema: T.StructType
    keys: Sequence[str]
    latest: bool = False

    def _combined(self, rows: DataFrame) -> DataFrame:
        values = [c for c in self.schema.names if c not in self.keys and c != "batch_id"]
        last = F.max("batch_id").alias("batch_id")
        if not self.latest:
            return rows.groupBy(*self.keys).agg(*[F.sum(c).alias(c) for c in values], last).select(*self.schema.names)
        versions = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"), last)
        return versions.select(*[F.col(f"_v.{c}").alias(c) if c in values else F.col(c) for c in self.schema.names])

    def _merged(self, level: int, first: int) -> str:
        return f"{self.path}_merged/{MERGE ** level}-batches-from-{first}"

    def _complete(self, spark: SparkSession, level: int, first: int) -> list[tuple[int, int]]:
        """A merged folder, or those that it is made of while it is not complete."""
        if level == 0 or _exists(spark, self._merged(level, first) + "/_SUCCESS"):
            return [(level, first)]
        size = MERGE ** (level - 1)
        return [x for i in range(MERGE) for x in self._complete(spark, level - 1, first + i * size)]

    def folders(self, spark: SparkSession, batches: int) -> list[tuple[int, int]]:
        """Level and first batch of the folders that cover the first ``batches`` batches."""
        found, first, level = [], 0, 0
        while MERGE ** (level + 1) <= batches:
            level += 1
        while first < batches:
            while first + MERGE ** level > batches:
                level -= 1
            found += self._complete(spark, level, first)
            first += MERGE ** level
        return found

    def _rows(self, spark: SparkSession, folders: list[tuple[int, int]]) -> DataFrame:
        single = [f"{self.path}/batch_id={first}" for level, first in folders if level == 0]
        merged = [self._merged(level, first) for level, first in folders if level]
        rows = spark.createDataFrame([], self.schema)
        if single:
            rows = rows.union(spark.read.schema(self.schema).option("basePath", self.path).parquet(*single))
        return rows.union(spark.read.schema(self.schema).parquet(*merged)) if merged else rows

    def merge(self, spark: SparkSession, batch_id: int) -> None:
        """Write the merged folders that end with this batch."""
        size, level = MERGE, 1
        while (batch_id + 1) % size == 0:
            first, part = batch_id + 1 - size, size // MERGE
            parts = [x for i in range(MERGE) for x in self._complete(spark, level - 1, first + i * part)]
            self._combined(self._rows(spark, parts)).write.mode("overwrite").parquet(self._merged(level, first))
            size, level = size * MERGE, level + 1

    def read(self, spark: SparkSession) -> DataFrame:
        """The current table, without ``batch_id``; empty before the first batch."""
        batches = 0
        if _exists(spark, self.path):
            store, place = _on_storage(spark, self.path)
            names = [f.getPath().getName() for f in store.listStatus(place)]
            batches = max((int(n.removeprefix("batch_id=")) + 1 for n in names if n.startswith("batch_id=")), default=0)
        return self._combined(self._rows(spark, self.folders(spark, batches))).drop("batch_id")


def batch_writer(table: BatchTable, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A foreachBatch function that writes each batch (optionally transformed) to its
    folder of ``table`` and merges older ones when their number is reached."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(f"{table.path}/batch_id={batch_id}")
        table.merge(batch.sparkSession, batch_id)
    return write


def run_available(df: DataFrame, table: BatchTable, checkpoint: str, output_mode: str = "append",
                  transform: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Run a stream over everything currently available, then stop.  A
    later run with the same checkpoint resumes where this one ended."""
    query = (df.writeStream.outputMode(output_mode)
             .foreachBatch(batch_writer(table, transform))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query
