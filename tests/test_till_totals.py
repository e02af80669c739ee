"""Monthly store totals: any cut and order of loads gives the totals of the last versions, also after a stop."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from emporia.plans import till_totals

SCHEMA = "transaction_id long, version int, cancelled boolean, store_id long, txn_ts timestamp_ntz, quantity long, price double"


def feed() -> list[tuple]:
    """Made-up transactions with corrections, cancellations, moves to another month, copies and missing prices."""
    chance, rows = random.Random(5), []
    for i in range(120):
        for version in range(1, chance.randint(1, 3) + 1):
            when = dt.datetime(2024, chance.randint(1, 3), chance.randint(1, 28), 23, 59)
            rows.append((i, version, chance.random() < 0.2, i % 4, when, chance.randint(1, 4), None if i % 4 == 3 else chance.randint(100, 999) / 100))
    return rows + rows[:20]


def expected(rows: list[tuple]) -> dict:
    totals: dict = {}
    for _, _, cancelled, store, when, quantity, price in {r[0]: r for r in sorted(rows, key=lambda r: r[:2])}.values():
        if not cancelled:
            n, units, revenue = totals.get((store, when.date().replace(day=1)), (0, 0, None))
            amount = revenue if price is None else round((revenue or 0) + price * quantity, 2)
            totals[store, when.date().replace(day=1)] = n + 1, units + quantity, amount
    return totals


def found(spark, root) -> dict:
    return {(r["store_id"], r["month"]): (r["transactions"], r["units"], r["revenue"]) for r in till_totals.store_totals(spark, root).collect()}


def test_totals_do_not_depend_on_the_loads(spark, scratch, monkeypatch):
    rows = feed()
    shuffled = random.Random(1).sample(rows, len(rows))
    loads = [spark.createDataFrame(part, SCHEMA) for part in (shuffled[:90], shuffled[90:], shuffled[:90])]
    assert found(spark, scratch) == {}
    till_totals.load_transactions(spark, loads[0], scratch)
    assert found(spark, scratch) == expected(shuffled[:90])

    def stop(*_, **__):
        raise OSError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(till_totals, "upsert", stop)
        with pytest.raises(OSError):
            till_totals.load_transactions(spark, loads[1], scratch)
    assert found(spark, scratch) == expected(shuffled[:90])
    for load in loads[1:]:
        till_totals.load_transactions(spark, load, scratch)
        assert found(spark, scratch) == expected(rows)
