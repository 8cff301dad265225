"""The stored income summary, and charges screened as they arrive."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from clubhouse import jobs
from clubhouse.operators import reports
from clubhouse.plans import income_summary
from clubhouse.plans.income_summary import EVER, refresh_income_summary, stored_income
from clubhouse.sources.club import read_club
from clubhouse.sources.warehouse import Warehouse
from tests.compare import rows_of_spark
from tests.conftest import TINY


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _whole(db):
    return rows_of_spark(reports.monthly_income(db, *EVER))


def test_summary_follows_late_charges_and_settlements(spark, folder, monkeypatch):
    since, raw = jobs.INCOME_SINCE, read_club(spark, TINY)
    early = raw.with_tables(account_charges=raw["account_charges"].where(F.col("received_at") < F.lit(dt.datetime(2025, 6, 20))))
    wh = Warehouse(spark, folder)
    first = refresh_income_summary(spark, folder, since, early).collect()
    assert first and rows_of_spark(stored_income(wh)) == _whole(wh.club())
    assert all(r.income_after == r.income_before + r.arrived + r.settled for r in first)
    held = wh.read("income_summary").count()
    assert refresh_income_summary(spark, folder, since).count() == 0  # nothing new
    assert wh.read("income_summary").count() == held
    wh.append("account_charges", raw["account_charges"].where(F.col("received_at") >= F.lit(dt.datetime(2025, 6, 20))))

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:  # a stop after staging
        patch.setattr(income_summary, "apply_settlement", stop)
        with pytest.raises(InterruptedError):
            refresh_income_summary(spark, folder, since)
    assert refresh_income_summary(spark, folder, since).count() > 0
    assert rows_of_spark(stored_income(wh)) == _whole(wh.club())
