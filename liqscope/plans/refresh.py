"""Keeping the published population up to date without rebuilding it.

The table is published in parts, each with all days of some of the accounts. When records arrive, only the
accounts that they can concern are computed again, and only parts in which rows really changed are written;
the next snapshot of the store names the old files of all other parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liqscope.operators.population import population
from liqscope.params import DEFAULT, RiskParams
from liqscope.plans.storage import materialize
from liqscope.sources import store

NAME = "population"
#: Parts of the table. More parts mean less to write for a small delivery, and more files.
PARTS = 64


def _part(parts: int) -> Column:
    return F.pmod(F.xxhash64("customer_id"), F.lit(parts)).cast("int")


def _in_parts(rows: DataFrame, parts: int) -> DataFrame:
    """The rows with their `part`, laid out so that each part is written by few tasks and sorted by customer and date."""
    return rows.withColumn("part", _part(parts)).repartition("part").sortWithinPartitions("part", "customer_id", "date")


def replaced_accounts(held: DataFrame, fresh: DataFrame, parts: int) -> DataFrame:
    """The accounts of `fresh` and those that only `held` has, laid out in parts. Each row is moved just once."""
    rows = held.withColumn("new", F.lit(False)).unionByName(fresh.withColumn("new", F.lit(True)))
    account = Window.partitionBy("part", "customer_id").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    return rows.withColumn("part", _part(parts)).repartition("part").withColumn("newest", F.max("new").over(account)) \
        .where("new = newest").drop("new", "newest")


def publish_population(txns: DataFrame, accounts: DataFrame, store_dir: str, p: RiskParams = DEFAULT,
                       parts: int = PARTS) -> DataFrame:
    """Publish the population of the given records in parts, and return it."""
    spark = txns.sparkSession
    folders = store.write_data(_in_parts(population(txns, accounts, p), parts), store_dir, NAME, "part")
    store.commit(spark, store_dir, {NAME: folders})
    return store.read_table(spark, store_dir, folders)


def concerned_accounts(txns: DataFrame, new: DataFrame) -> DataFrame:
    """customer_id of every account that a version of a newly delivered transaction ever named."""
    sent = new.select("txn_id").where("txn_id is not null").distinct()
    return txns.join(sent, "txn_id", "left_semi").select("customer_id").where("customer_id is not null").distinct()


def _checksums(rows: DataFrame, name: str) -> DataFrame:
    """One number for each account that changes with any of its rows."""
    return rows.groupBy("customer_id").agg(F.sum(F.xxhash64(*sorted(rows.columns)).cast("decimal(38,0)")).alias(name))


def refresh_population(txns: DataFrame, new: DataFrame, accounts: DataFrame, store_dir: str, p: RiskParams = DEFAULT,
                       parts: int = PARTS) -> list[int]:
    """Bring the published population up to date with `txns`, of which `new` arrived since; returns the parts written.

    `txns` holds every record delivered so far. Accounts that `new` does not concern keep their rows, and so
    do those whose rows come out the same, so a repeated delivery writes nothing. `parts` must be the number
    that the table was published with.
    """
    spark = txns.sparkSession
    # The panel drops the bookings of all other accounts once they are summed by day, which is when they are few.
    fresh = materialize(population(txns, accounts.join(concerned_accounts(txns, new), "customer_id", "left_semi"), p))
    folders = store.snapshot(spark, store_dir)[NAME]
    held = _checksums(store.read_table(spark, store_dir, folders), "old")
    changed = _checksums(fresh, "now").join(held, "customer_id", "left").where(~F.col("now").eqNullSafe(F.col("old")))
    stale = sorted(r.part for r in changed.select(_part(parts).alias("part")).distinct().collect())  # `parts` rows at most
    if stale:
        rows = fresh.where(_part(parts).isin(stale))
        if old := {i: folders[i] for i in stale if i in folders}:
            rows = replaced_accounts(store.read_table(spark, store_dir, old), rows, parts)
        else:
            rows = _in_parts(rows, parts)
        store.commit(spark, store_dir, {NAME: folders | store.write_data(rows, store_dir, NAME, "part")})
    return stale
