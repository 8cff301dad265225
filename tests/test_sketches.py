"""Approximate jobs stay within their stated error bounds of exact answers."""

from __future__ import annotations

import pytest

from clubhouse import jobs
from tests.conftest import ODD, SMALL, duck_over


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_attendees_within_five_percent(spark, folder):
    exact = dict(duck_over(folder).execute("""
        SELECT CAST(date_trunc('month', e.event_date) AS DATE), count(DISTINCT upper(trim(a.member_id)))
        FROM member_events a JOIN club_events e ON e.event_id = a.event_id GROUP BY 1
    """).fetchall())
    got = {r["month"]: r["attendees"] for r in jobs.approx_attendees_by_month(spark, folder).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_quantiles_rank_within_one_percent(spark, folder):
    con = duck_over(folder)
    amounts = {}
    for month, total in con.execute("""
        SELECT CAST(date_trunc('month', charge_date) AS DATE), charge_total
        FROM (SELECT DISTINCT charge_id, charge_date, charge_total FROM account_charges WHERE success)
    """).fetchall():
        amounts.setdefault(month, []).append(total)
    got = {r["month"]: r for r in jobs.approx_charge_quantiles(spark, folder).collect()}
    assert set(got) == set(amounts)
    for month, values in amounts.items():
        values.sort()
        n = len(values)
        assert got[month]["charges"] == n
        for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = got[month][col]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = p * n
            # Some rank of the value lies within 1% of the count of the target rank.
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (month, col, v)


@pytest.mark.parametrize("folder", [SMALL, ODD])
@pytest.mark.parametrize("phi", [0.01, 0.002])
def test_heavy_accounts_guarantees(spark, folder, phi):
    con = duck_over(folder)
    exact = dict(con.execute(
        "SELECT rtrim(account_identification), count(*) FROM account_charges GROUP BY 1"
    ).fetchall())
    total = sum(exact.values())
    got = {r["account_identification"]: r["attempts"] for r in jobs.approx_heavy_accounts(spark, folder, phi=phi).collect()}
    for acct, n in exact.items():
        if n >= phi * total:
            assert acct in got
    for acct, est in got.items():
        assert exact[acct] >= phi / 2 * total
        assert est <= exact[acct]
        assert exact[acct] - est <= phi / 2 * total
