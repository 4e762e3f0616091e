"""Small feeds that the tests build; accounts, amounts and dates are made up for them."""

from __future__ import annotations

import datetime as dt

from liqscope.sources import schemas

START = dt.datetime(2026, 3, 2, 12)


def at(day: int, hours: float = 0) -> dt.datetime:
    """Noon of a day of the history, counted from 0, and some hours later."""
    return START + dt.timedelta(days=day, hours=hours)


def txns(spark, rows):
    """Transactions (txn_id, customer_id, day, amount_cents, channel[, booked_at])."""
    full = [(i, c, at(day), booked[0] if booked else at(day, 1), a, ch, None) for i, c, day, a, ch, *booked in rows]
    return spark.createDataFrame(full, schemas.TXNS)


def accounts(spark, opening, segment="s"):
    """Accounts with the given opening balances in cents."""
    rows = [(c, segment, v, dt.date(2020, 1, 1), START) for c, v in opening.items()]
    return spark.createDataFrame(rows, schemas.ACCOUNTS)
