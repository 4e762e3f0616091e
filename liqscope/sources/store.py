"""Where result tables are kept: the published store, single tables, CSV exports and the dashboard loader.

The store publishes many tables as one snapshot:

    <store>/data/<table>/<stamp>/          data files, which never change
    <store>/snapshots/<stamp>/             (table_name, part, folder): the folders that make up each table

A snapshot counts from the moment it is complete, so a reader sees either all tables of one publication or
all of the one before. A table can be published in parts; bringing it up to date then writes only the parts
that changed and a new snapshot, which names the old folders of all others. One writer at a time.

A single table or CSV export has a folder of its own, which holds just the last run. Nothing is ever
deleted: earlier runs move to `_replaced` beside it, for operations to clear.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liqscope.sources import schemas

CUSTOMER_TABLES = ("population", "population_meta", "forecasts", "anomalies", "forecast_meta",
                   "customer_features")
SNAPSHOT = "table_name string, part int, folder string"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def new_stamp() -> str:
    """A folder name that sorts by time."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def layout(df: DataFrame, name: str) -> DataFrame:
    """Customer tables are range-partitioned and sorted by customer (and date) for skipping."""
    if name in CUSTOMER_TABLES and "customer_id" in df.columns:
        order = ["customer_id"] + (["date"] if "date" in df.columns else [])
        return df.repartitionByRange("customer_id").sortWithinPartitions(*order)
    return df


# Single tables ------------------------------------------------------------------------

def _swap_in(spark: SparkSession, staged: str, target: str) -> None:
    """Put a finished folder in the place of `target`, which moves aside if it exists."""
    fs, new = _fs(spark, staged)
    old = _fs(spark, target)[1]
    if fs.exists(old):
        aside = _fs(spark, os.path.join(os.path.dirname(target), "_replaced", f"{os.path.basename(target)}-{new_stamp()}"))[1]
        fs.mkdirs(aside.getParent())
        fs.rename(old, aside)
    fs.mkdirs(old.getParent())
    if not fs.rename(new, old):
        raise OSError(f"cannot move {staged} to {target}")


def replace_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write `df` to `<folder>/<name>` in the place of an earlier run, and return what was written.

    The new rows are complete before the old ones move aside, so they may be derived from them.
    """
    spark, target = df.sparkSession, os.path.join(folder, name)
    staged = os.path.join(folder, "_staged", f"{name}-{new_stamp()}")
    layout(df, name).write.parquet(staged)
    _swap_in(spark, staged, target)
    return spark.read.schema(df.schema).parquet(target)


def export_csv(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each table as CSV with a header to `<out_dir>/<table>`, replacing an earlier run; counts are read back."""
    rows = []
    for name, df in tables.items():
        staged = os.path.join(out_dir, "_staged", f"{name}-{new_stamp()}")
        out = df.select(*[F.date_format(c, "yyyy-MM-dd").alias(c) if t == "date" else F.col(c)
                          for c, t in df.dtypes])
        out.write.option("header", True).csv(staged)
        _swap_in(spark, staged, os.path.join(out_dir, name))
        rows.append((name, spark.read.option("header", True).csv(os.path.join(out_dir, name)).count()))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def read_csv_table(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).option("header", True).option("dateFormat", "yyyy-MM-dd").csv(path)


# The published store --------------------------------------------------------------------

Folders = dict[str, dict[int | None, str]]  # for each table its parts (None: the whole table) and their folders


def snapshot(spark: SparkSession, store: str) -> Folders:
    """The newest complete snapshot; empty if nothing was published."""
    top = os.path.join(store, "snapshots")
    for stamp in reversed(list_dirs(spark, top)):
        if exists(spark, os.path.join(top, stamp, "_SUCCESS")):
            found: Folders = {}
            for row in spark.read.schema(SNAPSHOT).parquet(os.path.join(top, stamp)).collect():
                found.setdefault(row.table_name, {})[row.part] = row.folder
            return found
    return {}


def read_table(spark: SparkSession, store: str, folders: dict[int | None, str]) -> DataFrame:
    """A table, or some of its parts, from the folders that a snapshot names."""
    return spark.read.parquet(*(os.path.join(store, f) for f in folders.values()))


def read_published(spark: SparkSession, store: str, name: str) -> DataFrame | None:
    folders = snapshot(spark, store).get(name)
    return read_table(spark, store, folders) if folders else None


def write_data(df: DataFrame, store: str, name: str, part: str | None = None) -> dict[int | None, str]:
    """Write new data files of a table, by the whole-numbered column `part` if given; the next `commit` makes them count."""
    folder = os.path.join("data", name, new_stamp())
    target = os.path.join(store, folder)
    if part is None:
        layout(df, name).write.parquet(target)
        return {None: folder}
    df.write.partitionBy(part).parquet(target)
    return {int(d.split("=")[1]): os.path.join(folder, d) for d in list_dirs(df.sparkSession, target) if "=" in d}


def commit(spark: SparkSession, store: str, tables: Folders) -> None:
    """Publish a snapshot in which `tables` replace those of the same name; all others stay."""
    rows = [(name, part, folder) for name, folders in (snapshot(spark, store) | tables).items()
            for part, folder in folders.items()]
    spark.createDataFrame(rows, SNAPSHOT).coalesce(1).write.parquet(os.path.join(store, "snapshots", new_stamp()))


def publish(spark: SparkSession, tables: dict[str, DataFrame | None], store: str) -> DataFrame:
    """Write the tables that are present and publish them together; one row for each with the count read back."""
    written = {name: write_data(df, store, name) for name, df in tables.items() if df is not None}
    commit(spark, store, written)
    rows = [(name, read_table(spark, store, folders).count()) for name, folders in written.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def load_dashboard_tables(spark: SparkSession, store: str | None, csv_dir: str | None) -> dict[str, tuple[str, DataFrame]]:
    """The seven dashboard tables, each from the same snapshot of the store, else from CSV, else empty but typed.

    A store that cannot be read (broken snapshot, missing or damaged files) counts as absent.
    """
    out = {}
    try:
        published = snapshot(spark, store) if store else {}
    except (PySparkException, Py4JJavaError):
        published = {}
    for name, schema in schemas.PUBLISHED.items():
        csv_path = os.path.join(csv_dir, name) if csv_dir else None
        try:
            out[name] = ("store", schemas.conform(read_table(spark, store, published[name]), schema))
        except (KeyError, PySparkException, Py4JJavaError):
            if csv_path and exists(spark, csv_path):
                out[name] = ("csv", read_csv_table(spark, csv_path, schema))
            else:
                out[name] = ("empty", spark.createDataFrame([], schema))
    return out
