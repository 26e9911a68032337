"""Output tables for streaming jobs, by epoch or by key, and running a stream to its end.

A micro-batch writes its rows to ``<root>/epoch=<id>``, replacing whatever an earlier attempt
of the same epoch wrote, so a restarted stream that replays an epoch writes it once.

A keyed table holds one row per key.  Its keys are dealt to buckets, and a micro-batch writes those that it touches anew, merged
with what they held.  A small file then names the folder of every bucket; readers follow the newest one, so a batch counts as a
whole or not at all.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlens.operators.ranking import one_per_key
from forumlens.sources.tables import SCHEMAS, table_path
from forumlens.sources.warehouse import Warehouse


def table_stream(spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the files of table ``name``.

    ``source`` is either a landing folder the table's files arrive in, or a folder holding
    ``<name>.parquet``; the table is named through a one-character glob class so the file
    source accepts a single-file table as well as a folder of files.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(source, name)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


class EpochStore:
    """Rows written per epoch under ``<root>/epoch=<id>``, optionally partitioned further by
    ``partition_cols`` so readers that join on them read only the folders they need."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, partition_cols: tuple[str, ...] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_cols = tuple(partition_cols)

    def _exists(self) -> bool:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return bool(path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path))

    def put(self, df: DataFrame, epoch: int) -> None:
        writer = df.select(*self.schema.fieldNames()).write.mode("overwrite")
        if self.partition_cols:
            writer = writer.partitionBy(*self.partition_cols)
        writer.parquet(f"{self.root}/epoch={epoch}")

    def read(self) -> DataFrame:
        """All rows with their ``epoch`` column."""
        data = [f for f in self.schema.fields if f.name not in self.partition_cols]
        parts = [f for f in self.schema.fields if f.name in self.partition_cols]
        full = T.StructType([*data, T.StructField("epoch", T.LongType()), *parts])
        if not self._exists():
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(self.root)

    def before(self, epoch: int) -> DataFrame:
        return self.read().filter(F.col("epoch") < epoch)

    def upto(self, epoch: int) -> DataFrame:
        return self.read().filter(F.col("epoch") <= epoch)

    def latest(self, keys: list[str]) -> DataFrame:
        """Newest version of every key."""
        return one_per_key(self.read(), keys, [F.col("epoch").desc()]).drop("epoch")


class KeyedTable:
    """A table of ``schema`` with one row for each value of ``keys``.

    ``merge`` makes one row per key out of rows that were there and new ones.  Choose more ``buckets`` the larger the table gets;
    they cannot be changed later.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str],
                 merge: Callable[[DataFrame], DataFrame], buckets: int = 32):
        self.spark, self.files, self.schema, self.merge = spark, Warehouse(spark, root), schema, merge
        self.bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int").alias("bucket")

    def _places(self, before: int | None = None) -> dict[str, int]:
        """The epoch that wrote each bucket last."""
        epochs = [int(name.split("/")[1]) for name in self.files.names("_places/*") if name.split("/")[1].isdigit()]
        newest = max((e for e in epochs if before is None or e < before), default=None)
        return {} if newest is None else json.loads(self.files.read_text(self.files.path("_places", str(newest))))

    def _rows(self, places: dict[str, int]) -> DataFrame:
        if not places:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(self.files.path(f"epoch={epoch}", f"bucket={b}") for b, epoch in places.items()))

    def read(self) -> DataFrame:
        return self._rows(self._places())

    def upsert(self, rows: DataFrame, epoch: int) -> None:
        """Merge ``rows`` into the table, once for each ``epoch`` however often it is replayed."""
        done = self.files.path("_places", str(epoch))
        if self.files.exists(done):
            return
        arrived = self.files.path("_arrived", str(epoch))
        rows.select(*self.schema.fieldNames(), self.bucket).write.mode("overwrite").parquet(arrived)
        new = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField("bucket", T.IntegerType())])).parquet(arrived)
        touched = {str(r["bucket"]) for r in new.select("bucket").distinct().collect()}
        places = self._places(epoch)
        held = self._rows({b: e for b, e in places.items() if b in touched})
        merged = self.merge(held.unionByName(new.select(*held.columns))).select(*held.columns, self.bucket)
        merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(self.files.path(f"epoch={epoch}"))
        self.files.write_text(done, json.dumps(places | dict.fromkeys(touched, epoch)))


def run_until_done(query_df: DataFrame, checkpoint: str, handler=None, output_mode: str = "append",
                   name: str | None = None) -> None:
    """Run a stream over everything available now (restartable from ``checkpoint``)."""
    writer = query_df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    if handler is not None:
        writer = writer.foreachBatch(handler)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
