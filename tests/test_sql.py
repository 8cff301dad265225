"""SQL and DataFrame forms of the reports agree."""

from __future__ import annotations

import datetime as dt

import pytest

from clubhouse import sql
from clubhouse.operators import renewals, reports
from clubhouse.sources.club import read_club
from tests.compare import rows_of_spark
from tests.conftest import ODD

AS_OF = dt.date(2025, 6, 6)
BEGIN, END = dt.date(2014, 1, 1), dt.date(2025, 6, 30)


@pytest.fixture(scope="module")
def db(spark):
    club = read_club(spark, ODD)
    sql.register(spark, club, AS_OF)
    return club


def test_table_functions_match_dataframes(spark, db):
    b, e = f"DATE'{BEGIN}'", f"DATE'{END}'"
    pairs = [
        (f"SELECT * FROM monthly_income({b}, {e})", reports.monthly_income(db, BEGIN, END)),
        (f"SELECT * FROM new_signups({b}, {e})", reports.new_signups(db, BEGIN, END)),
        (f"SELECT * FROM event_attendance({b}, {e})", reports.event_attendance(db, BEGIN, END)),
        (f"SELECT * FROM member_birthdays(DATE'{AS_OF}')", reports.member_birthdays(db, AS_OF)),
    ]
    for statement, frame in pairs:
        assert rows_of_spark(spark.sql(statement)) == rows_of_spark(frame), statement


def test_views_match_dataframes(spark, db):
    assert rows_of_spark(spark.sql("SELECT * FROM all_events")) == rows_of_spark(reports.all_events(db))
    assert rows_of_spark(spark.sql("SELECT * FROM renewal_list")) == rows_of_spark(
        renewals.renewal_list(db, AS_OF)
    )


def test_renewal_list_follows_the_day(spark, db):
    for day in (dt.date(2025, 6, 1), dt.date(2025, 2, 28)):
        spark.sql(f"SET VAR report_day = DATE'{day}'")
        assert rows_of_spark(spark.table("renewal_list")) == rows_of_spark(renewals.renewal_list(db, day))
    spark.sql(f"SET VAR report_day = DATE'{AS_OF}'")
    assert rows_of_spark(spark.table("current_paid_members")) == rows_of_spark(reports.current_paid_members(db))


def test_reports_show_rows_that_arrive_later(spark, tmp_path):
    club = read_club(spark, ODD)
    for name in club:
        club[name].write.parquet(f"{tmp_path}/{name}.parquet")
    session = spark.newSession()
    sql.register(session, read_club(session, str(tmp_path)), AS_OF)
    before = session.table("member_emails").count()
    club["member_email"].write.mode("append").parquet(f"{tmp_path}/member_email.parquet")
    assert session.table("member_emails").count() == 2 * before > 0


def test_report_sizes_are_those_of_the_jobs(spark):
    from clubhouse import jobs

    session = spark.newSession()
    got = {(r["report"], r["day"]): r["row_count"] for r in jobs.publish_sql_reports(session, ODD).collect()}
    assert len(got) == 18
    for day in (AS_OF, AS_OF + dt.timedelta(days=1)):
        year = {"begin": dt.date(2025, 1, 1), "end": day}
        assert got["new_signups", day] == jobs.new_signups(spark, ODD, **year).count()
        assert got["event_attendance", day] == jobs.event_attendance(spark, ODD, **year).count()
        assert got["renewal_list", day] == jobs.renewal_list(spark, ODD, as_of=day).count()
        assert got["current_member_contact", day] == jobs.current_member_contact(spark, ODD).count()


def test_income_over_years_sums_to_the_whole_range(spark, db):
    # Law: income over a range equals the sum over a split of it into whole months.
    by_year = spark.sql("""
        SELECT i.month, i.income
        FROM VALUES (2014), (2015), (2016), (2017), (2018), (2019), (2020), (2021), (2022),
                    (2023), (2024), (2025) AS y(year),
             LATERAL monthly_income(make_date(y.year, 1, 1), make_date(y.year, 12, 31)) i
    """)
    assert rows_of_spark(by_year) == rows_of_spark(reports.monthly_income(db, BEGIN, dt.date(2025, 12, 31)))


def test_register_names_every_table_view_and_function(spark):
    names = sql.register(spark, read_club(spark, ODD), AS_OF)
    assert {"members", "account_charges", "renewal_list", "all_events"} <= set(names)
    assert set(sql.TABLE_FUNCTIONS) <= set(names)
    assert spark.sql("SELECT club_date('02-30-2024') IS NULL AS bad, member_key(' m1 ') AS mk").first() == (True, "M1")


def test_job_parameters_override_by_keyword(spark):
    from clubhouse import jobs

    one_month = jobs.monthly_income(spark, ODD, begin=dt.date(2020, 3, 1), end=dt.date(2020, 3, 31))
    months = {r["month"] for r in one_month.collect()}
    assert months <= {dt.date(2020, 3, 1)}
