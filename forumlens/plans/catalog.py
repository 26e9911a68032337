"""Named catalog tables in which every reference holds, and restoring tables from a backup.

Both write all tables completely before any name or folder changes, so that a stop before that leaves everything as it was, and
running the job again after a later stop completes it.
"""

from __future__ import annotations

import datetime as dt

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from forumlens.operators.tree import with_replies
from forumlens.plans.maintenance import backup_export
from forumlens.session import scratch_path
from forumlens.sources.tables import POST_TYPES, SCHEMAS, STORED_TABLES, load_tables, table_path
from forumlens.sources.warehouse import Warehouse


def _lacks(rows: DataFrame, column: str, kept: DataFrame, key: str, reason: str) -> DataFrame:
    """``rows`` with ``reason`` filled in where none was and ``column`` leads to no row of ``kept``."""
    keys = kept.select(F.col(key).alias("__key"), F.lit(True).alias("__found")).distinct()
    return rows.join(keys, rows[column] == keys["__key"], "left").withColumn(
        "reason", F.coalesce("reason", F.when(F.col("__found").isNull(), reason))).drop("__key", "__found")


def checked_tables(spark: SparkSession, data_dir: str, folder: str) -> list[tuple[str, int, int, int]]:
    """Write each stored table's distinct rows below ``folder``, with a ``reason`` for those that cannot be kept.

    Such are posts of an unknown type, and rows that refer to one that isn't kept: so a comment takes along its replies at any
    depth, and all their observations.  Replies in a circle are kept.  Returns for each table its name and the numbers of rows
    read, rejected and kept, which are counted while the rows are written.
    """
    t, counts = load_tables(spark, data_dir), {}

    def distinct(name: str) -> DataFrame:
        rows = t.table(name).groupBy(*SCHEMAS[name].fieldNames()).agg(F.count("*").alias("copies"))
        return rows.withColumn("reason", F.lit(None).cast("string"))

    def written(name: str, rows: DataFrame, *more: str) -> DataFrame:
        counts[name] = Observation()
        rows = rows.observe(counts[name], F.coalesce(F.sum("copies"), F.lit(0)).alias("read"), F.count("reason").alias("rejected"),
                            F.count("*").alias("distinct"))
        rows.select(*SCHEMAS[name.lstrip("_")].fieldNames(), "reason", *more).write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def kept(rows: DataFrame) -> DataFrame:
        return rows.where("reason is null")

    feeds = kept(written("feeds", distinct("feeds")))
    known_type = F.coalesce(F.col("type").isin(*POST_TYPES), F.lit(False))
    posts = kept(written("posts", distinct("posts").withColumn("reason", F.when(~known_type, "unknown type"))))

    # What is lost follows from the links alone, so the texts of comments are dealt out once, to find repeated rows.
    rows = written("_comments", distinct("comments"), "copies")
    links = rows.select("id", "post_id", "parent_comment")
    homeless = links.join(posts.select(F.col("id").alias("post_id")), "post_id", "left_anti")
    orphans = links.where("parent_comment is not null").join(links.select(F.col("id").alias("parent_comment")), "parent_comment", "left_anti")
    homeless.withColumn("homeless", F.lit(True)).unionByName(orphans.withColumn("homeless", F.lit(False))).write.parquet(f"{folder}/_faults")
    faults = (spark.read.parquet(f"{folder}/_faults").groupBy(*(F.col(c).alias(f"lost_{c}") for c in links.columns))
              .agg(F.when(F.bool_or("homeless"), "no post").otherwise("no parent").alias("fault")))
    with_replies(links.select("id", F.col("parent_comment").alias("parent")), faults.select(F.col("lost_id").alias("id"))).withColumn(
        "gone", F.lit("no parent")).write.parquet(f"{folder}/_gone")
    at_fault = [rows[c].eqNullSafe(faults[f"lost_{c}"]) for c in links.columns]
    comments = kept(written("comments", rows.join(faults, at_fault, "left").join(spark.read.parquet(f"{folder}/_gone"), "id", "left")
                            .withColumn("reason", F.coalesce("fault", "gone"))))

    written("feed_posts", _lacks(_lacks(distinct("feed_posts"), "feed_id", feeds, "feed_id", "no snapshot"), "post_id", posts, "id", "no post"))
    written("feed_comments", _lacks(_lacks(distinct("feed_comments"), "feed_id", feeds, "feed_id", "no snapshot"),
                                    "comment_id", comments, "id", "no comment"))
    found = {name: seen.get for name, seen in counts.items()}
    found["comments"]["read"] = found["_comments"]["read"]
    return [(name, found[name]["read"], found[name]["rejected"], found[name]["distinct"] - found[name]["rejected"]) for name in STORED_TABLES]


def load_catalog_tables(spark: SparkSession, data_dir: str, database: str = "forum", location: str | None = None) -> DataFrame:
    """Load the stored tables into tables ``<database>.<name>`` in which every reference holds.

    Rejected rows go to ``<database>.rejected_rows``, as JSON with table and reason.  Returns (table_name, rows_read, rows_repeated,
    rows_rejected, rows_kept).  Files are written to a new folder below ``location``.  All queries read the tables by name if
    they get ``catalog:<database>`` as their data folder.
    """
    folder = scratch_path(spark, "catalog") if location is None else f"{location.rstrip('/')}/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"
    counts, rejected = [], None
    for name, read, lost, kept in checked_tables(spark, data_dir, f"{folder}/checked"):
        checked = spark.read.parquet(f"{folder}/checked/{name}")
        checked.where("reason is null").drop("reason").write.parquet(f"{folder}/{name}")
        bad = checked.where("reason is not null").select(
            F.lit(name).alias("table_name"), "reason", F.to_json(F.struct(*SCHEMAS[name].fieldNames())).alias("row"))
        rejected = bad if rejected is None else rejected.unionByName(bad)
        counts.append((name, read, read - kept - lost, lost, kept))
    rejected.write.parquet(f"{folder}/rejected_rows")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name in (*STORED_TABLES, "rejected_rows"):
        # The tables' files are their own folders, so dropping a name removes no file.
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
        spark.catalog.createTable(f"`{database}`.`{name}`", f"{folder}/{name}", "parquet", SCHEMAS.get(name, rejected.schema))
    return spark.createDataFrame(counts, "table_name string, rows_read long, rows_repeated long, rows_rejected long, rows_kept long")


def restore_backup(spark: SparkSession, data_dir: str, export: str | None = None, target: str | None = None) -> DataFrame:
    """Restore all tables of an export into the data folder ``target``; returns (table_name, rows_expected, rows_restored).

    By default a new export of ``data_dir`` is restored into a new folder.  All tables are copied next to the target and counted
    first.  If one is missing, unreadable or has another number of rows than the manifest says, the export is refused with a
    ValueError and the target's tables stay as they were.  Tables that are replaced are kept in the target's folder ``_replaced``.
    """
    if export is None:
        root = scratch_path(spark, "backups")
        backup_export(spark, data_dir, root, "now")
        export = f"{root}/now"
    files = Warehouse(spark, target or scratch_path(spark, "restored"))
    run = scratch_path(spark, "restore").rsplit("/", 1)[1]
    counts = []
    try:
        manifest = spark.read.schema("table_name string, row_count long").json(f"{export.rstrip('/')}/_manifest").collect()
        if not manifest:
            raise ValueError(f"{export} has no tables")
        for name, expected in sorted(manifest):
            staged = files.path("_restoring", run, name)
            spark.read.parquet(f"{export.rstrip('/')}/{name}").write.parquet(staged)
            counts.append((name, expected, spark.read.parquet(staged).count()))
            if counts[-1][2] != expected:
                raise ValueError(f"{export}: {name} has {counts[-1][2]} rows, not {expected}")
    except (PySparkException, Py4JJavaError) as error:
        raise ValueError(f"{export} is not a complete export: {str(error)[:500]}") from error
    for name, *_ in counts:
        place = table_path(files.root, name)
        if files.exists(place):
            files.move(place, files.path("_replaced", run, f"{name}.parquet"))
        files.move(files.path("_restoring", run, name), place)
    return spark.createDataFrame(counts, "table_name string, rows_expected long, rows_restored long")
