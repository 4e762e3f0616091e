"""Published tables switch together, are brought up to date in parts, and replaced tables hold one run."""

import os

import pytest

from liqscope.operators.population import population
from liqscope.plans import refresh
from liqscope.sources import store
from tests.bank import accounts, at, txns


def test_reader_sees_one_publication(spark, tmp_path):
    folder = str(tmp_path)
    store.publish(spark, {"a": spark.range(2), "b": spark.range(2), "absent": None}, folder)
    store.write_data(spark.range(5), folder, "a")  # a publication that is still being written
    seen = store.snapshot(spark, folder)
    assert set(seen) == {"a", "b"} and store.read_table(spark, folder, seen["a"]).count() == 2
    store.publish(spark, {"a": spark.range(3), "b": spark.range(3)}, folder)
    assert [store.read_table(spark, folder, seen[t]).count() for t in "ab"] == [2, 2]
    assert [store.read_published(spark, folder, t).count() for t in "ab"] == [3, 3]


def test_unreadable_store_falls_back_to_csv(spark, tmp_path):
    rows = spark.createDataFrame([("2026-05-01", "s", 1.0, 2.0, 3.0)], "date string, segment string, median_balance double, mean_fhs double, pct_fhs_danger double")
    rows = rows.withColumn("date", rows.date.cast("date"))
    store.export_csv(spark, {"segment_summary": rows}, str(tmp_path / "csv"))
    store.publish(spark, {"segment_summary": rows}, str(tmp_path / "store"))
    load = lambda: store.load_dashboard_tables(spark, str(tmp_path / "store"), str(tmp_path / "csv"))
    assert load()["segment_summary"][0] == "store" and load()["forecasts"][0] == "empty"
    for folder, _, files in os.walk(tmp_path / "store" / "data"):
        for f in files:
            if f.endswith(".parquet"):
                (tmp_path / os.path.join(folder, f)).write_bytes(b"made up: a damaged file")
            elif f.endswith(".crc"):
                os.truncate(os.path.join(folder, f), 0)
    source, table = load()["segment_summary"]
    assert source == "csv" and table.collect() == rows.collect()


def test_plain_read_of_a_replaced_table_gives_the_last_run(spark, tmp_path):
    store.replace_table(spark.range(3), str(tmp_path), "t")
    again = store.replace_table(spark.read.parquet(str(tmp_path / "t")).where("id > 0"), str(tmp_path), "t")
    assert again.count() == spark.read.parquet(str(tmp_path / "t")).count() == 2


def contents(rows):
    return sorted(map(tuple, rows.collect()))


def test_refresh_equals_a_rebuild_and_leaves_other_accounts_alone(spark, tmp_path):
    folder, people = str(tmp_path), accounts(spark, {c: 100 for c in "ABCDEFGH"})
    first = [(i, c, i, -10 * i, None) for i, c in enumerate("ABCDEFGH")]
    # Transaction 1 moves from B to C, 2 comes again as it was, 3 becomes invalid.
    later = [(1, "C", 1, -10, None, at(50)), (2, "C", 2, -20, None), (3, None, 3, -30, None, at(50)), (9, "A", 80, 5, None)]
    refresh.publish_population(txns(spark, first), people, folder, parts=16)
    before = store.snapshot(spark, folder)["population"]
    everything, new = txns(spark, first + later), txns(spark, later)
    written = refresh.refresh_population(everything, new, people, folder, parts=16)
    after = store.snapshot(spark, folder)["population"]
    assert contents(store.read_published(spark, folder, "population")) == contents(population(everything, people))
    assert 0 < len(written) < len(before) and {i for i in after if after[i] != before.get(i)} == set(written)
    assert refresh.refresh_population(everything, new, people, folder, parts=16) == []
    assert store.snapshot(spark, folder)["population"] == after


def test_refresh_adds_an_account_to_an_empty_part(spark, tmp_path):
    folder = str(tmp_path)
    refresh.publish_population(txns(spark, []), accounts(spark, {"A": 1}), folder, parts=64)
    new, both = txns(spark, [(1, "B", 1, 5, None)]), accounts(spark, {"A": 1, "B": 2})
    refresh.refresh_population(new, new, both, folder, parts=64)
    assert contents(store.read_published(spark, folder, "population")) == contents(population(new, both))


def test_refresh_moves_each_row_of_a_changed_part_once(spark, capsys):
    table = spark.range(6).selectExpr("cast(id % 3 as string) customer_id", "date_add(date'2026-03-02', cast(id as int)) date", "id")
    fresh = table.where("customer_id = '1'").selectExpr("customer_id", "date", "id + 100 id")
    rows = refresh.replaced_accounts(table, fresh, 4)
    assert sorted(r.id for r in rows.collect()) == [0, 2, 3, 5, 101, 104]
    capsys.readouterr()
    rows.explain()
    assert capsys.readouterr().out.split("Initial Plan")[-1].count("Exchange") == 1
