"""Keep daily balances, overdraft alerts and segment flows current from the transaction stream.

Design:

* The feed is read as a file stream and aggregated by txn_id (state in
  Spark's state store, evenly spread): the last booked version of each
  transaction and the number of its deliveries. Each micro-batch writes
  the versions it changed; for transactions delivered more than once the
  version that counted before is looked up and taken back. A re-send
  thus never counts twice, however late, even if it moves a transaction
  to another day or account.
* Each micro-batch is handled in `foreachBatch`: signed valid records are
  summed per (customer, day) and written as that batch's deltas under
  `deltas/batch=<id>`. Rewriting a batch's own folder makes a replayed
  batch idempotent: after a restart nothing is lost or counted twice.
* The result tables are then upserted: only the partitions holding an
  affected customer (by hash bucket) or an affected day are recomputed
  from all deltas and overwritten (dynamic partition overwrite). Each of
  them gets a marker row without values, so that a partition whose last
  result was withdrawn is overwritten too; readers leave markers out.
* Accounts that join the master between batches count as affected, with
  all transactions that came before them.

No record is dropped for lateness; there is no watermark because the
business rule needs every record, and the state that grows is the set of
seen txn_ids, which is exactly what exact de-duplication requires.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liqscope.operators.panel import account_master
from liqscope.params import DEFAULT, RiskParams
from liqscope.plans.storage import checkpoint_dir
from liqscope.sources import schemas

BUCKETS = 64
DELTAS = schemas.ddl("customer_id STRING, date DATE, in_c BIGINT, out_c BIGINT, n_txns BIGINT, "
                     "bucket INT, batch BIGINT")

VERSIONS = ("txn_id BIGINT, version STRUCT<booked_at: TIMESTAMP_NTZ, ts: TIMESTAMP_NTZ, amount_cents: BIGINT, "
            "customer_id: STRING>, deliveries BIGINT, batch BIGINT")
#: A column that every result row of a table fills and no marker row does.
RESULT_VALUE = {"daily_balances": "txn_count", "overdraft_alerts": "days_below_zero", "segment_flows": "n_txns"}
SEEN_ACCOUNTS = schemas.ddl("customer_id STRING, batch BIGINT")


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def _bucket(col: str = "customer_id"):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(BUCKETS)).cast("int")


class FeedStream:
    """One streaming pipeline with its own folder of state and result tables."""

    def __init__(self, spark: SparkSession, txns_path: str, accounts: DataFrame, out_dir: str,
                 p: RiskParams = DEFAULT, files_per_trigger: int | None = None):
        self.spark = spark
        self.txns_path = txns_path
        self.master = account_master(accounts)
        self.out_dir = out_dir
        self.p = p
        self.files_per_trigger = files_per_trigger

    def path(self, name: str) -> str:
        return os.path.join(self.out_dir, name)

    # Source -----------------------------------------------------------------------
    def source(self) -> DataFrame:
        """The feed as a file stream: a folder of Parquet files, or a single Parquet file."""
        reader = self.spark.readStream.schema(schemas.TXNS)
        if self.files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.files_per_trigger)
        if _is_dir(self.spark, self.txns_path):
            return reader.parquet(self.txns_path)
        folder, name = os.path.split(self.txns_path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)

    # One micro-batch --------------------------------------------------------------
    def _changes(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The versions that this batch brings, with sign 1, and those they replace, with sign -1."""
        self._write_batch(batch, "versions", batch_id)
        versions = self.spark.read.schema(VERSIONS).parquet(self.path("versions"))
        new = versions.where(F.col("batch") == batch_id)
        again = new.where("deliveries > 1").select("txn_id")
        old = (versions.where(F.col("batch") < batch_id).join(again, "txn_id", "left_semi")
               .groupBy("txn_id").agg(F.max("version").alias("version")))
        return (new.select("version.*", F.lit(1).alias("sign"))
                .unionByName(old.select("version.*", F.lit(-1).alias("sign"))))

    def _deltas(self, changes: DataFrame) -> DataFrame:
        """Signed valid records summed per (customer, day); sums that cancel out are left out."""
        d = F.to_date("ts")
        amt = F.col("amount_cents") * F.col("sign")
        raw = F.col("amount_cents")
        valid = changes.where(F.col("customer_id").isNotNull() & F.col("ts").isNotNull() & raw.isNotNull()
                              & (d >= F.lit(self.p.span_start)) & (d <= F.lit(self.p.span_end)))
        daily = valid.groupBy("customer_id", d.alias("date")).agg(
            F.sum(F.when(raw > 0, amt).otherwise(0)).alias("in_c"),
            F.sum(F.when(raw < 0, -amt).otherwise(0)).alias("out_c"),
            F.sum("sign").cast("long").alias("n_txns"))
        return daily.where("in_c <> 0 or out_c <> 0 or n_txns <> 0").withColumn("bucket", _bucket())

    def _write_partitions(self, df: DataFrame, name: str, by: str) -> None:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(by).parquet(self.path(name)))

    def _write_batch(self, df: DataFrame, name: str, batch_id: int) -> None:
        self._write_partitions(df.withColumn("batch", F.lit(batch_id).cast("long")), name, "batch")

    def _replace(self, df: DataFrame, name: str, affected: DataFrame) -> None:
        """Overwrite the partitions named by the one column of `affected`, also those without rows in `df`."""
        by = affected.columns[0]
        self._write_partitions(df.unionByName(affected, allowMissingColumns=True).repartition(by), name, by)

    def _new_accounts(self, batch_id: int) -> DataFrame:
        """Accounts of the master that no earlier batch has seen."""
        accounts = self.master.select("customer_id")
        if batch_id:
            seen = self.spark.read.schema(SEEN_ACCOUNTS).parquet(self.path("seen_accounts"))
            accounts = accounts.join(seen.where(F.col("batch") < batch_id), "customer_id", "left_anti")
        self._write_batch(accounts, "seen_accounts", batch_id)
        return (self.spark.read.schema(SEEN_ACCOUNTS).parquet(self.path("seen_accounts"))
                .where(F.col("batch") == batch_id).select("customer_id"))

    def handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._write_batch(self._deltas(self._changes(batch, batch_id)), "deltas", batch_id)
        everything = self.spark.read.schema(DELTAS).parquet(self.path("deltas"))
        mine = everything.where(F.col("batch") == batch_id)
        joined = self._new_accounts(batch_id)
        buckets = mine.select("bucket").union(joined.select(_bucket())).distinct()
        days = mine.select("date").union(everything.join(joined, "customer_id", "left_semi").select("date")).distinct()
        daily = self.daily_table(everything.join(buckets, "bucket", "left_semi"))
        self._replace(daily, "daily_balances", buckets)
        accounts = self.master.withColumn("bucket", _bucket()).join(buckets, "bucket", "left_semi")
        self._replace(self.alerts_table(daily, accounts), "overdraft_alerts", buckets)
        flows = self.segment_flows_table(everything.join(days, "date", "left_semi"))
        self._replace(flows.withColumn("day", F.col("date")), "segment_flows", days.select(F.col("date").alias("day")))

    # Derived tables (batch logic over deltas) ------------------------------------
    def daily_table(self, deltas: DataFrame) -> DataFrame:
        per_day = deltas.groupBy("bucket", "customer_id", "date").agg(
            F.sum("in_c").alias("in_c"), F.sum("out_c").alias("out_c"), F.sum("n_txns").alias("n_txns"))
        df = per_day.where(F.col("n_txns") > 0).join(self.master, "customer_id")
        running = Window.partitionBy("customer_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
        net = F.col("in_c") - F.col("out_c")
        return df.select(
            "bucket", "customer_id", "date", "segment", "opening_cents",
            (net / 100.0).alias("day_net"), F.col("n_txns").cast("long").alias("txn_count"),
            ((F.col("opening_cents") + F.sum(net).over(running)) / 100.0).alias("balance"))

    def alerts_table(self, daily: DataFrame, accounts: DataFrame) -> DataFrame:
        """First day below zero, its balance and the number of span days below zero.

        A balance holds from its day until the next day with transactions;
        before an account's first such day (or over the whole span if it has
        none) the opening balance holds. `accounts` are the accounts of the
        buckets being recomputed, with their bucket.
        """
        end = F.date_add(F.lit(self.p.span_end), 1)
        w = Window.partitionBy("customer_id").orderBy("date")
        rows = daily.withColumn("_next", F.coalesce(F.lead("date").over(w), end))
        rows = rows.withColumn("_days", F.datediff("_next", "date"))
        firsts = daily.groupBy("customer_id").agg(F.min("date").alias("_first"))
        opening = (accounts.join(firsts, "customer_id", "left")
                   .where(F.col("opening_cents") < 0)
                   .select("bucket", "customer_id", F.lit(self.p.span_start).alias("date"), "segment",
                           (F.col("opening_cents") / 100.0).alias("balance"),
                           F.datediff(F.coalesce(F.col("_first"), end), F.lit(self.p.span_start)).alias("_days"))
                   .where(F.col("_days") > 0))
        spells = rows.select("bucket", "customer_id", "date", "segment", "balance", "_days").unionByName(opening)
        below = spells.where(F.col("balance") < 0)
        return below.groupBy("bucket", "customer_id").agg(
            F.max("segment").alias("segment"),
            F.min("date").alias("first_overdraft_date"),
            F.min_by("balance", "date").alias("balance_at_alert"),
            F.sum("_days").cast("long").alias("days_below_zero"))

    def segment_flows_table(self, deltas: DataFrame) -> DataFrame:
        per_cust = deltas.groupBy("customer_id", "date").agg(
            F.sum("in_c").alias("in_c"), F.sum("out_c").alias("out_c"), F.sum("n_txns").alias("n_txns"))
        df = per_cust.where(F.col("n_txns") > 0).join(self.master.select("customer_id", "segment"), "customer_id")
        return df.groupBy("segment", "date").agg(
            (F.sum("in_c") / 100.0).alias("inflow"), (F.sum("out_c") / 100.0).alias("outflow"),
            F.sum("n_txns").cast("long").alias("n_txns"), F.count(F.lit(1)).cast("long").alias("n_customers"))

    # Running ----------------------------------------------------------------------
    def run_available(self) -> None:
        """Process everything available now, then stop; resumable from the checkpoint."""
        deliveries = self.source().select("txn_id", "customer_id", "ts", "booked_at", "amount_cents") \
            .where(F.col("txn_id").isNotNull())
        version = F.struct("booked_at", "ts", "amount_cents", "customer_id")
        stream = deliveries.groupBy("txn_id").agg(F.max(version).alias("version"), F.count("*").alias("deliveries"))
        query = (stream.writeStream.outputMode("update").foreachBatch(self.handle_batch)
                 .option("checkpointLocation", self.path("_checkpoint"))
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def read(self, name: str) -> DataFrame:
        """A result table without the marker rows."""
        return self.spark.read.parquet(self.path(name)).where(F.col(RESULT_VALUE[name]).isNotNull())

    def run_to_end(self) -> "FeedStream":
        self.run_available()
        return self

    def daily_balances(self) -> DataFrame:
        return self.read("daily_balances").select("customer_id", "date", "day_net", "txn_count", "balance")

    def overdraft_alerts(self) -> DataFrame:
        return self.read("overdraft_alerts").select("customer_id", "segment", "first_overdraft_date",
                                                    "balance_at_alert", "days_below_zero")

    def segment_flows(self) -> DataFrame:
        return self.read("segment_flows").select("segment", "date", "inflow", "outflow", "n_txns", "n_customers")


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run, under the session's shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return os.path.join(base, "liqscope-streams", f"{name}-{uuid.uuid4().hex}")


def _stream(spark: SparkSession, root: str, name: str) -> FeedStream:
    from liqscope.sources import tables
    out = fresh_output_dir(spark, name)
    return FeedStream(spark, os.path.join(root, "txns.parquet"), tables.read_accounts(spark, root), out).run_to_end()


def stream_daily_balances(spark: SparkSession, root: str) -> DataFrame:
    """Run the feed stream over `root`'s txns to the end; the upserted daily balances."""
    return _stream(spark, root, "daily_balances").daily_balances()


def stream_overdraft_alerts(spark: SparkSession, root: str) -> DataFrame:
    return _stream(spark, root, "overdraft_alerts").overdraft_alerts()


def stream_segment_flows(spark: SparkSession, root: str) -> DataFrame:
    return _stream(spark, root, "segment_flows").segment_flows()
