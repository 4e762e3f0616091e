"""The feed stream survives a stop and restart and ends equal to the batch panel."""

import datetime as dt
import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq

from liqscope.plans import reference_sql
from liqscope.sources import store, tables
from liqscope.streaming.feed import FeedStream
from tests.compare import compare


def _split_feed(src: str, folder: str, parts: int) -> list[str]:
    """Write the feed as `parts` files in booking order, as it would arrive."""
    t = pq.read_table(src)
    t = t.take(pc.sort_indices(t, sort_keys=[("booked_at", "ascending")]))
    size = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * size, size), path)
        paths.append(path)
    return paths


def test_restart_without_loss_or_double_count(spark, sf0001):
    work = tempfile.mkdtemp(prefix="stream-test-")
    feed_dir, staged = os.path.join(work, "feed"), os.path.join(work, "staged")
    os.makedirs(feed_dir)
    os.makedirs(staged)
    files = _split_feed(os.path.join(sf0001, "txns.parquet"), staged, 3)
    out = os.path.join(work, "out")
    accounts = tables.read_accounts(spark, sf0001)
    for f in files[:2]:
        os.link(f, os.path.join(feed_dir, os.path.basename(f)))
    FeedStream(spark, feed_dir, accounts, out, files_per_trigger=1).run_available()
    # Stop, then the rest of the feed arrives and the stream resumes from its checkpoint.
    os.link(files[2], os.path.join(feed_dir, os.path.basename(files[2])))
    fs = FeedStream(spark, feed_dir, accounts, out, files_per_trigger=1)
    fs.run_available()
    # Running again with nothing new changes nothing.
    fs.run_available()
    for name, df in (("stream_daily_balances", fs.daily_balances()),
                     ("stream_overdraft_alerts", fs.overdraft_alerts()),
                     ("stream_segment_flows", fs.segment_flows())):
        problems = compare(df, sf0001, reference_sql.all_queries()[name])
        assert not problems, name + "\n" + "\n".join(problems)


def _deliver(spark, folder, name, rows):
    """One more file of the feed; rows are (txn_id, customer_id, day, hour of booking, amount in cents)."""
    cols = "txn_id long, customer_id string, ts timestamp_ntz, booked_at timestamp_ntz, amount_cents long, " \
           "channel string, description string"
    made = [(i, c, dt.datetime(2026, 3, day), dt.datetime(2026, 6, 1, hour), cents, None, None)
            for i, c, day, hour, cents in rows]
    os.makedirs(folder, exist_ok=True)
    pq.write_table(spark.createDataFrame(made, cols).coalesce(1).toArrow(), os.path.join(folder, name))


def _accounts(spark, opening):
    return spark.createDataFrame(
        [(c, "gig_worker", cents, dt.date(2020, 1, 1), dt.datetime(2026, 1, 1)) for c, cents in opening.items()],
        "customer_id string, segment string, opening_cents long, opened_on date, updated_at timestamp_ntz")


def test_late_and_moved_records_withdraw_results(spark, tmp_path):
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    _deliver(spark, feed, "a.parquet", [(1, "A", 5, 1, -20000), (2, "B", 6, 1, 700), (3, "D", 7, 1, -500)])
    first = FeedStream(spark, feed, _accounts(spark, {"A": 10000, "B": 0, "C": 0}), out)
    first.run_available()
    assert [(r.customer_id, r.balance_at_alert) for r in first.overdraft_alerts().collect()] == [("A", -100.0)]
    # A late credit lifts A above zero, a re-send moves B's only record to C and another day, D and E join.
    _deliver(spark, feed, "b.parquet", [(4, "A", 4, 2, 50000), (2, "C", 8, 2, 700), (1, "A", 5, 1, -20000)])
    second = FeedStream(spark, feed, _accounts(spark, {"A": 10000, "B": 0, "C": 0, "D": 0, "E": -100}), out)
    second.run_available()
    days = {(r.customer_id, r.date.day, r.txn_count, r.balance) for r in second.daily_balances().collect()}
    assert days == {("A", 4, 1, 600.0), ("A", 5, 1, 400.0), ("C", 8, 1, 7.0), ("D", 7, 1, -5.0)}
    assert {(r.customer_id, r.days_below_zero) for r in second.overdraft_alerts().collect()} == {("D", 85), ("E", 90)}
    assert {r.date.day: r.n_txns for r in second.segment_flows().collect()} == {4: 1, 5: 1, 7: 1, 8: 1}


def test_feed_without_overdraft_gives_an_empty_alert_table(spark, tmp_path):
    feed = str(tmp_path / "feed")
    _deliver(spark, feed, "a.parquet", [(1, "A", 5, 1, 100)])
    stream = FeedStream(spark, feed, _accounts(spark, {"A": 0}), str(tmp_path / "out"))
    stream.run_available()
    assert stream.overdraft_alerts().count() == 0


def test_csv_export_is_replaced_on_rerun(spark, tmp_path):
    for n in (3, 2):
        store.export_csv(spark, {"t": spark.range(n)}, str(tmp_path))
    assert store.read_csv_table(spark, str(tmp_path / "t"), "id long").count() == 2
