"""The ingest job run continuously over raw pages arriving as a stream.

Pages land in an epoch store as they arrive.  A crawl (clock hour) is loaded once pages fetched at
least ``allowance_hours`` after its end have been seen, or when the source is exhausted, by the same
batch load as :func:`forumlens.plans.ingest.ingest_pages`.

No page is too late: when one arrives for a crawl that has been loaded, that crawl and the ones loaded
after it are loaded again from their landed pages, as one batch that replaces theirs.  Later crawls
take part because first versions and snapshot ids depend on earlier ones.  So the tables equal a batch
load of all pages, in whatever order they come; the allowance only saves loading crawls twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlens.functions.timefmt import MICROS_PER_HOUR
from forumlens.plans.ingest import ingest_pages
from forumlens.session import scratch_path
from forumlens.sources.tables import RAW_PAGES, STORED_TABLES
from forumlens.sources.warehouse import Warehouse
from forumlens.streaming.store import EpochStore, run_until_done, table_stream

LANDING_SCHEMA = T.StructType([*RAW_PAGES.fields, T.StructField("hour_key", T.LongType())])
SEEN_SCHEMA = T.StructType([T.StructField("hour_key", T.LongType()), T.StructField("max_fetched", T.TimestampType())])
LOAD_SCHEMA = T.StructType([T.StructField("batch_id", T.StringType()), T.StructField("hour_key", T.LongType())])


def _hour_key(ts):
    return F.floor(F.unix_micros(ts) / MICROS_PER_HOUR).cast("bigint")


def _hours(rows: DataFrame) -> set[int]:
    return {r[0] for r in rows.select("hour_key").distinct().collect() if r[0] is not None}


class StreamIngest:
    """Continuous ingest state: landed pages (partitioned by crawl hour), the crawl hours seen with
    their newest fetch time, and the crawl hours of each batch that was loaded.

    The lists of hours hold one row per crawl hour and arrival, so deciding which crawls to load
    reads small tables; only the pages of the crawls being loaded are read back.  A batch's hours
    are written before its rows and count once the warehouse has committed the batch."""

    def __init__(self, spark: SparkSession, warehouse: Warehouse, state_root: str, allowance_hours: int = 6):
        self.spark = spark
        self.wh = warehouse
        self.state_root = state_root.rstrip("/")
        self.allowance_hours = allowance_hours
        self.landing = EpochStore(spark, f"{self.state_root}/landing", LANDING_SCHEMA, ("hour_key",))
        self.seen = EpochStore(spark, f"{self.state_root}/seen", SEEN_SCHEMA)
        self.loads = EpochStore(spark, f"{self.state_root}/loads", LOAD_SCHEMA)

    def _loaded(self) -> dict[int, str]:
        """The batch that holds each loaded crawl hour."""
        current = self.wh.batches()
        return {r["hour_key"]: r["batch_id"] for r in self.loads.read().collect() if r["batch_id"] in current}

    def _load(self, batch_id: str, tag: int, due: set[int], arrived: set[int]) -> None:
        """Load the crawl hours that are ``due`` and not loaded yet, and again those that pages have
        ``arrived`` for since, along with all loaded hours after the first of them."""
        if self.wh.exists(self.wh.committed_path(batch_id)):
            return
        loaded = self._loaded()
        hours = due - loaded.keys() | arrived & loaded.keys()
        if not hours:
            return
        replaced = {b for hour, b in loaded.items() if hour >= min(hours)}
        hours |= {hour for hour, b in loaded.items() if b in replaced}
        self.loads.put(self.spark.createDataFrame([(batch_id, h) for h in sorted(hours)], LOAD_SCHEMA), tag)
        pages = (self.landing.read().filter(F.col("hour_key").isin(sorted(hours)))
                 .drop("epoch", "hour_key").dropDuplicates(["page_id"]))
        ingest_pages(self.wh, pages, batch_id, sorted(replaced))

    def handle(self, batch: DataFrame, epoch: int) -> None:
        landed = batch.dropDuplicates(["page_id"]).withColumn("hour_key", _hour_key(F.col("fetched_at")))
        self.landing.put(landed, epoch)
        mine = self.landing.read().filter(F.col("epoch") == epoch)
        self.seen.put(mine.groupBy("hour_key").agg(F.max("fetched_at").alias("max_fetched")), epoch)
        seen = self.seen.upto(epoch)
        horizon = seen.select(F.max("max_fetched")).first()[0]
        if horizon is None:
            return
        limit = F.unix_micros(F.lit(horizon)) - self.allowance_hours * MICROS_PER_HOUR
        closed = seen.filter((F.col("hour_key") + 1) * MICROS_PER_HOUR <= limit)
        self._load(f"stream-{epoch}", 2 * epoch, _hours(closed), _hours(seen.filter(F.col("epoch") == epoch)))

    def finish(self) -> None:
        """Load every crawl still open (the source has been read to its end)."""
        last = self.seen.read().select(F.max("epoch")).first()[0]
        if last is not None:
            self._load(f"stream-final-{last}", 2 * last + 1, _hours(self.seen.read()), set())

    def rows_added(self) -> DataFrame:
        batches = set(self._loaded().values())
        counts = [(name, self.wh.batch_rows(name, batches).count()) for name in STORED_TABLES]
        return self.spark.createDataFrame(counts, "table_name string, rows_added bigint")

    def run(self, source: str, max_files_per_trigger: int | None = None, finish: bool = True) -> DataFrame:
        pages = table_stream(self.spark, source, "raw_pages", max_files_per_trigger)
        run_until_done(pages, f"{self.state_root}/checkpoint", self.handle)
        if finish:
            self.finish()
        return self.rows_added()


def stream_ingest_raw_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw pages of ``data_dir`` into a warehouse seeded with its five tables;
    returns rows added per table."""
    root = scratch_path(spark, "stream_ingest_raw_pages")
    wh = Warehouse.create_from(spark, data_dir, f"{root}/warehouse")
    return StreamIngest(spark, wh, f"{root}/state").run(data_dir)
