"""The club's tables and reports for Spark SQL users.

`register(spark, db)` makes, for the session:

- every club table a temporary view under its own name;
- the list reports temporary views: `current_member_contact`, `member_emails`,
  `all_events`, `current_paid_members`, `attendance_counts`, and `renewal_list`
  with the members due today;
- the shared column rules SQL functions (`member_key`, `club_date`);
- the parameterised reports SQL table functions, usable in FROM and under
  LATERAL: `monthly_income(begin, end)`, `new_signups(begin, end)`,
  `event_attendance(begin, end)`, `member_birthdays(as_of)`, `renewals_due(as_of)`.

Reports are planned anew whenever they are read, and tables that are read from
files show the files of that moment. `SET VAR report_day = DATE'2025-06-06'` makes
`renewal_list` show another day, until the variable is set to NULL.

The SQL functions are inlined by the analyser, so Catalyst plans them like
any query: filters on the parameters reach the Parquet scans.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from clubhouse.functions.columns import ISO_DATE, US_DATE
from clubhouse.operators import reports
from clubhouse.sources.club import table_location
from clubhouse.sources.schema import TABLES

SCALAR_FUNCTIONS = {
    "member_key": "CREATE OR REPLACE TEMPORARY FUNCTION member_key(s STRING) RETURNS STRING "
    "RETURN upper(trim(s))",
    "club_date": "CREATE OR REPLACE TEMPORARY FUNCTION club_date(s STRING) RETURNS DATE RETURN "
    f"CASE WHEN s RLIKE '{US_DATE}' THEN try_to_date(s, 'MM-dd-yyyy') "
    f"WHEN s RLIKE '{ISO_DATE}' THEN try_to_date(s, 'yyyy-MM-dd') END",
}

TABLE_FUNCTIONS = {
    "monthly_income": """
CREATE OR REPLACE TEMPORARY FUNCTION monthly_income(begin_date DATE, end_date DATE)
RETURNS TABLE (month DATE, income DECIMAL(29,4))
RETURN SELECT trunc(t.transaction_date, 'MM'), CAST(sum(c.charge_total) AS DECIMAL(29,4))
FROM member_transactions t
JOIN (SELECT DISTINCT charge_id, tran_id, charge_total FROM account_charges WHERE success) c
  ON c.tran_id = t.tran_id
WHERE lower(trim(t.result)) = 'approved' AND t.transaction_date BETWEEN begin_date AND end_date
GROUP BY trunc(t.transaction_date, 'MM')
""",
    "new_signups": """
CREATE OR REPLACE TEMPORARY FUNCTION new_signups(begin_date DATE, end_date DATE)
RETURNS TABLE (month DATE, sign_ups BIGINT)
RETURN SELECT trunc(d, 'MM'), count(*)
FROM (SELECT club_date(join_date) AS d FROM members)
WHERE d BETWEEN begin_date AND end_date
GROUP BY trunc(d, 'MM')
""",
    "event_attendance": """
CREATE OR REPLACE TEMPORARY FUNCTION event_attendance(begin_date DATE, end_date DATE)
RETURNS TABLE (event_id BIGINT, event_title STRING, attendance BIGINT)
RETURN SELECT e.event_id, e.event_title, count(DISTINCT member_key(a.member_id))
FROM club_events e JOIN member_events a ON a.event_id = e.event_id
WHERE e.event_date BETWEEN begin_date AND end_date
GROUP BY e.event_id, e.event_title
""",
    "member_birthdays": """
CREATE OR REPLACE TEMPORARY FUNCTION member_birthdays(as_of DATE)
RETURNS TABLE (member_id STRING, first_name STRING, middle_name STRING, last_name STRING,
               birth_date DATE)
RETURN SELECT member_id, first_name, middle_name, last_name, club_date(birth_date)
FROM members WHERE month(club_date(birth_date)) = month(as_of)
""",
    "renewals_due": """
CREATE OR REPLACE TEMPORARY FUNCTION renewals_due(as_of DATE)
RETURNS TABLE (member_id STRING, first_name STRING, middle_name STRING, last_name STRING, join_date DATE,
               subscription_level INT, plan_price DECIMAL(19,4), card_number STRING, account_number STRING,
               account_email STRING)
RETURN SELECT m.member_id, m.first_name, m.middle_name, m.last_name, m.joined, m.subscription_level,
              s.plan_price, c.card_number, o.account_number, o.account_email
FROM (SELECT *, club_date(join_date) AS joined FROM members WHERE is_current) m
JOIN subscription_types s ON s.sub_id = m.subscription_level
LEFT JOIN card_payment c ON member_key(c.member_id) = member_key(m.member_id)
LEFT JOIN other_payment o ON member_key(o.member_id) = member_key(m.member_id)
WHERE m.joined <= as_of AND day(m.joined) = day(as_of) AND CASE m.subscription_level
  WHEN 4 THEN true
  WHEN 3 THEN month(as_of) - month(m.joined) IN (3, 6, 9)
  WHEN 2 THEN month(m.joined) = month(as_of)
  WHEN 1 THEN month(m.joined) = month(as_of) AND year(m.joined) % 2 = year(as_of) % 2
  ELSE false END
""",
}


VIEWS = {
    "current_member_contact": reports.CURRENT_MEMBER_CONTACT_SQL,
    "member_emails": reports.MEMBER_EMAILS_SQL,
    "all_events": reports.ALL_EVENTS_SQL,
    "current_paid_members": """
SELECT m.member_id, m.first_name, m.middle_name, m.last_name, m.gender, club_date(m.birth_date) AS birth_date,
       club_date(m.join_date) AS join_date, m.subscription_level, m.is_current, m.notes,
       a.address_id, a.mail_address, a.bill_address, a.city, a.state, a.zip_code
FROM members m JOIN addresses a ON member_key(a.member_id) = member_key(m.member_id)
WHERE m.is_current AND m.subscription_level <> 5
""",
    "attendance_counts": reports.ATTENDANCE_COUNTS_SQL,
    "renewal_list": "SELECT * FROM renewals_due(coalesce(report_day, current_date()))",
}


def _publish_table(spark: SparkSession, db: Mapping[str, DataFrame], name: str) -> None:
    """A view of a table; one over files lists them whenever it is read."""
    path = table_location(db, name)
    if path is None:
        db[name].createOrReplaceTempView(name)
        return
    columns = ", ".join(TABLES[name].columns)
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT {columns} FROM parquet.`{path.replace('`', '``')}`")


def register(spark: SparkSession, db: Mapping[str, DataFrame], as_of: dt.date | None = None) -> list[str]:
    """Register tables, report views and SQL functions; return the names made.

    With `as_of`, the renewal list shows that day until `report_day` is set anew.
    """
    tables = [name for name in TABLES if name in db]
    for name in tables:
        _publish_table(spark, db, name)
    for statement in {**SCALAR_FUNCTIONS, **TABLE_FUNCTIONS}.values():
        spark.sql(statement)
    show_day(spark, as_of)
    for name, query in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")
    return [*tables, *VIEWS, *SCALAR_FUNCTIONS, *TABLE_FUNCTIONS]


def show_day(spark: SparkSession, day: dt.date | None) -> None:
    """Let the renewal list show a day, or the current one if None."""
    spark.sql(f"DECLARE OR REPLACE VARIABLE report_day DATE DEFAULT {f"DATE'{day}'" if day else 'NULL'}")


def report_sizes(spark: SparkSession, days: Iterable[dt.date]) -> DataFrame:
    """The number of rows that each registered report shows on each day.

    Ranges run from the first day of the year up to the day.
    """
    rows = []
    for day in days:
        show_day(spark, day)
        year = f"DATE'{day.year:04}-01-01', DATE'{day}'"
        sources = {v: v for v in VIEWS if v != "attendance_counts"}
        sources |= {f: f"{f}({year})" for f in ("monthly_income", "event_attendance", "new_signups")}
        sources["member_birthdays"] = f"member_birthdays(DATE'{day}')"
        counts = " UNION ALL ".join(f"SELECT '{r}' AS report, count(*) AS n FROM {source}" for r, source in sources.items())
        rows += [(r["report"], day, r["n"]) for r in spark.sql(counts).collect()]  # a row a report
    show_day(spark, None)
    return spark.createDataFrame(rows, "report string, day date, row_count bigint")
