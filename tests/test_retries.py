"""Retried payments are written once, also after a stop between the writes."""

from __future__ import annotations

import tempfile

import pytest

from clubhouse import jobs
from clubhouse.plans import retries
from clubhouse.sources.warehouse import Warehouse, staged_plan
from tests.conftest import ODD


def test_a_stop_before_approval_charges_nobody_twice(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(retries, "_approve", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            jobs.retry_failed_payments(spark, ODD, days=3000, root=root)
    wh = Warehouse(spark, root)
    plan = staged_plan(wh, wh.run_folder("retries", jobs.AS_OF.isoformat())).where("status = 'retried'")
    success = {r["tran_id"]: r["success"] for r in plan.collect()}
    assert set(success.values()) == {True, False}
    written = wh.read("account_charges").count()

    again = {r["tran_id"]: r["status"] for r in jobs.retry_failed_payments(spark, ODD, days=3000, root=root).collect()}
    assert "retried" not in again.values()
    assert {t for t, status in again.items() if status == "charged_today"} >= {t for t, ok in success.items() if not ok}
    assert wh.read("account_charges").count() == written
    results = wh.read("member_transactions").join(plan.select("tran_id"), "tran_id").collect()
    assert {r["tran_id"]: r["result"] == "Approved" for r in results} == success
