"""Runnable jobs: each takes a Spark session and the folder holding the club's
tables, reads what it needs, and returns the job's result as a DataFrame.

Parameters default to the club's standing run: reports over the whole
history, date-based jobs as of a fixed day in the last loaded month. Every
default can be overridden by keyword.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubhouse import sql
from clubhouse.functions.sql import render
from clubhouse.operators import (
    analytics,
    billing,
    households,
    identity,
    intake,
    lapse_model,
    membership,
    recommendations,
    renewals,
    reports,
    retries,
    rules,
    sketches,
    topics,
    updates,
)
from clubhouse.plans import intake as intake_writes
from clubhouse.plans import billing_run, changes, income_summary, loads
from clubhouse.plans import retries as retry_writes
from clubhouse.sources import ingest
from clubhouse.sources.club import read_club, read_table, scratch_path
from clubhouse.sources.schema import MEMBERSHIP_CHANGES
from clubhouse.streaming import feeds, screening

# Standing parameters.
HISTORY_BEGIN = dt.date(2014, 1, 1)
HISTORY_END = dt.date(2025, 6, 30)
BACKFILL_LAST = dt.date(2025, 6, 30)
SIGNUP_END = dt.date(2026, 12, 31)
EVENTS_END = dt.date(2025, 12, 31)
AS_OF = dt.date(2025, 6, 6)
BACKFILL_FIRST = dt.date(2025, 6, 1)
INCOME_SINCE = dt.datetime(2025, 6, 1)


def _club(spark: SparkSession, path: str):
    return read_club(spark, path)


def _warehouse(spark, root) -> str:
    """The warehouse to write to: by default a fresh one under the checkpoint folder."""
    return root or scratch_path(spark, "warehouse")


# ---------------------------------------------------------------- reports


def monthly_income(spark, path, begin=HISTORY_BEGIN, end=HISTORY_END) -> DataFrame:
    return reports.monthly_income(_club(spark, path), begin, end)


def new_signups(spark, path, begin=HISTORY_BEGIN, end=SIGNUP_END) -> DataFrame:
    return reports.new_signups(_club(spark, path), begin, end)


def event_attendance(spark, path, begin=HISTORY_BEGIN, end=EVENTS_END) -> DataFrame:
    return reports.event_attendance(_club(spark, path), begin, end)


def member_birthdays(spark, path, as_of=AS_OF) -> DataFrame:
    return reports.member_birthdays(_club(spark, path), as_of)


def current_member_contact(spark, path) -> DataFrame:
    return reports.current_member_contact(_club(spark, path))


def member_emails(spark, path) -> DataFrame:
    return reports.member_emails(_club(spark, path))


def all_events(spark, path) -> DataFrame:
    return reports.all_events(_club(spark, path))


def current_paid_members(spark, path) -> DataFrame:
    return reports.current_paid_members(_club(spark, path))


def member_ledger(spark, path, members=None) -> DataFrame:
    """Ledger of the given members; by default of every lapsed member."""
    db = _club(spark, path)
    if members is None:
        members = db["members"].where(~db["members"]["is_current"])
    return reports.member_ledger(db, members)


def attendance_counts(spark, path) -> DataFrame:
    return reports.attendance_counts(_club(spark, path))


def interest_catalog(spark, path, root=None) -> DataFrame:
    return loads.publish_interest_catalog(spark, path, _warehouse(spark, root))


def member_interest_list(spark, path) -> DataFrame:
    return topics.member_interest_list(_club(spark, path))


def event_topic_list(spark, path) -> DataFrame:
    return topics.event_topic_list(_club(spark, path))


def attendance_by_topic(spark, path) -> DataFrame:
    return topics.attendance_by_topic(_club(spark, path))


def check_unique_interests(spark, path) -> DataFrame:
    return topics.check_unique_interests(_club(spark, path))


# ---------------------------------------------------------------- renewals


def renewals_monthly(spark, path, as_of=AS_OF) -> DataFrame:
    return renewals.renewals_monthly(_club(spark, path), as_of)


def renewals_quarterly(spark, path, as_of=AS_OF) -> DataFrame:
    return renewals.renewals_quarterly(_club(spark, path), as_of)


def renewals_yearly(spark, path, as_of=AS_OF) -> DataFrame:
    return renewals.renewals_yearly(_club(spark, path), as_of)


def renewals_two_year(spark, path, as_of=AS_OF) -> DataFrame:
    return renewals.renewals_two_year(_club(spark, path), as_of)


def renewal_list(spark, path, as_of=AS_OF) -> DataFrame:
    return renewals.renewal_list(_club(spark, path), as_of)


def renewal_list_calendar(spark, path, as_of=AS_OF) -> DataFrame:
    return renewals.renewal_list_calendar(_club(spark, path), as_of)


def payment_routing(spark, path, as_of=AS_OF) -> DataFrame:
    return renewals.payment_routing(_club(spark, path), as_of)


# ---------------------------------------------------------------- billing


def bill_transactions(spark, path, as_of=AS_OF) -> DataFrame:
    return billing.bill_transactions(_club(spark, path), as_of)


def bill_charges(spark, path, as_of=AS_OF) -> DataFrame:
    return billing.bill_charges(_club(spark, path), as_of)


def bill_renewals(spark, path, as_of=AS_OF, root=None) -> DataFrame:
    """Bill the members due on a day into a warehouse (by default a fresh one); what became of each."""
    return billing_run.run_billing(spark, _warehouse(spark, root), as_of, raw=_club(spark, path)).drop("billing_date")


def daily_billing_backfill(spark, path, first=BACKFILL_FIRST, last=BACKFILL_LAST, root=None) -> DataFrame:
    """Bill every day of a range into a warehouse (by default a fresh one)."""
    return billing_run.run_billing(spark, _warehouse(spark, root), first, last, _club(spark, path))


def assign_identity(spark, path) -> DataFrame:
    return identity.assign_identity(_club(spark, path))


# ---------------------------------------------------------------- rules

EXPIRED_SINCE = dt.date(2025, 1, 1)


def check_not_null(spark, path) -> DataFrame:
    return rules.check_not_null(_club(spark, path))


def check_value_bounds(spark, path) -> DataFrame:
    return rules.check_value_bounds(_club(spark, path))


def check_primary_keys(spark, path) -> DataFrame:
    return rules.check_primary_keys(_club(spark, path))


def check_foreign_keys(spark, path) -> DataFrame:
    return rules.check_foreign_keys(_club(spark, path))


def check_domains(spark, path) -> DataFrame:
    return rules.check_domains(_club(spark, path))


def check_member_dates(spark, path, as_of=AS_OF) -> DataFrame:
    return rules.check_member_dates(_club(spark, path), as_of)


def check_stated_invariants(spark, path) -> DataFrame:
    return rules.check_stated_invariants(_club(spark, path))


def check_online_accounts(spark, path) -> DataFrame:
    return rules.check_online_accounts(_club(spark, path))


def check_bank_accounts(spark, path) -> DataFrame:
    return rules.check_bank_accounts(_club(spark, path))


def check_charge_accounts(spark, path) -> DataFrame:
    return rules.check_charge_accounts(_club(spark, path))


def check_expired_cards(spark, path, as_of=AS_OF, since=EXPIRED_SINCE) -> DataFrame:
    return rules.check_expired_cards(_club(spark, path), as_of, since)


def check_series_admins(spark, path) -> DataFrame:
    return rules.check_series_admins(_club(spark, path))


# ---------------------------------------------------------------- analytics

DUNNING_DAYS = 30
PENDING_MIN_DAYS = 7
EXPIRY_WINDOW_DAYS = 60
TOP_ACCOUNTS = 10
TOP_EVENTS = 20


def result_charge_mismatch(spark, path) -> DataFrame:
    return analytics.result_charge_mismatch(_club(spark, path))


def double_billed_members(spark, path) -> DataFrame:
    return analytics.double_billed_members(_club(spark, path))


def charge_retry_profile(spark, path) -> DataFrame:
    return analytics.charge_retry_profile(_club(spark, path))


def member_lifetime_value(spark, path) -> DataFrame:
    return analytics.member_lifetime_value(_club(spark, path))


def revenue_by_plan_month(spark, path) -> DataFrame:
    return analytics.revenue_by_plan_month(_club(spark, path))


def earned_income(spark, path) -> DataFrame:
    return analytics.earned_income(_club(spark, path))


def membership_history(spark, path) -> DataFrame:
    return membership.membership_history(read_table(spark, path, MEMBERSHIP_CHANGES))


def monthly_churn(spark, path) -> DataFrame:
    return membership.monthly_churn(read_table(spark, path, MEMBERSHIP_CHANGES))


def membership_survival(spark, path) -> DataFrame:
    return membership.membership_survival(read_table(spark, path, MEMBERSHIP_CHANGES), _club(spark, path)["members"])


def topic_affinity(spark, path) -> DataFrame:
    return topics.topic_affinity(_club(spark, path))


def cohort_retention(spark, path) -> DataFrame:
    return analytics.cohort_retention(_club(spark, path))


def decline_rate_by_card_type(spark, path) -> DataFrame:
    return analytics.decline_rate_by_card_type(_club(spark, path))


def duplicate_successful_charges(spark, path) -> DataFrame:
    return analytics.duplicate_successful_charges(_club(spark, path))


def members_without_payment_method(spark, path) -> DataFrame:
    return analytics.members_without_payment_method(_club(spark, path))


def email_case_collisions(spark, path) -> DataFrame:
    return analytics.email_case_collisions(_club(spark, path))


def membership_by_plan(spark, path) -> DataFrame:
    return analytics.membership_by_plan(_club(spark, path))


def duplicate_member_candidates(spark, path) -> DataFrame:
    return analytics.duplicate_member_candidates(_club(spark, path))


def staff_event_load(spark, path) -> DataFrame:
    return analytics.staff_event_load(_club(spark, path))


def series_summary(spark, path) -> DataFrame:
    return analytics.series_summary(_club(spark, path))


def member_activity_summary(spark, path) -> DataFrame:
    return analytics.member_activity_summary(_club(spark, path))


RECOVERY_DAYS = 30


def failed_payment_recovery(spark, path, days=RECOVERY_DAYS) -> DataFrame:
    return analytics.failed_payment_recovery(_club(spark, path), days)


def series_retention(spark, path) -> DataFrame:
    return analytics.series_retention(_club(spark, path))


def attendance_before_join(spark, path) -> DataFrame:
    return analytics.attendance_before_join(_club(spark, path))


def pending_aging(spark, path, as_of=AS_OF, min_days=PENDING_MIN_DAYS) -> DataFrame:
    return analytics.pending_aging(_club(spark, path), as_of, min_days)


def dunning_list(spark, path, as_of=AS_OF, days=DUNNING_DAYS) -> DataFrame:
    return analytics.dunning_list(_club(spark, path), as_of, days)


def cards_expiring_soon(spark, path, as_of=AS_OF, days=EXPIRY_WINDOW_DAYS) -> DataFrame:
    return analytics.cards_expiring_soon(_club(spark, path), as_of, days)


def top_accounts_by_charges(spark, path, k=TOP_ACCOUNTS) -> DataFrame:
    return analytics.top_accounts_by_charges(_club(spark, path), k)


def top_events_by_attendance(spark, path, k=TOP_EVENTS) -> DataFrame:
    return analytics.top_events_by_attendance(_club(spark, path), k)


def publish_sql_reports(spark, path, as_of=AS_OF) -> DataFrame:
    """Publish the reports for SQL users of the session; their sizes on `as_of` and the day after."""
    sql.register(spark, _club(spark, path))
    return sql.report_sizes(spark, [as_of, as_of + dt.timedelta(days=1)])


# ---------------------------------------------------------------- graphs and sketches

HEAVY_SHARE = 0.01


def contact_households(spark, path) -> DataFrame:
    return households.contact_households(_club(spark, path))


def approx_attendees_by_month(spark, path) -> DataFrame:
    return sketches.approx_attendees_by_month(_club(spark, path))


def approx_charge_quantiles(spark, path) -> DataFrame:
    return sketches.approx_charge_quantiles(_club(spark, path))


def approx_heavy_accounts(spark, path, phi=HEAVY_SHARE) -> DataFrame:
    return sketches.approx_heavy_accounts(_club(spark, path), phi)


# ---------------------------------------------------------------- loads and changes

INSERT_DAY = dt.date(2025, 6, 6)
UPGRADE_JOINED_BEFORE = dt.date(2016, 1, 1)


def scan_typed_tables(spark, path) -> DataFrame:
    return ingest.scan_typed_tables(spark, path)


def ingest_members(spark, path, as_of=AS_OF, root=None) -> DataFrame:
    return loads.publish_member_sheet(spark, path, _warehouse(spark, root), as_of)


def ingest_charge_feed(spark, path, root=None) -> DataFrame:
    return loads.publish_charge_feed(spark, path, _warehouse(spark, root))


def validated_insert_charges(spark, path, day=INSERT_DAY, root=None) -> DataFrame:
    """Append a day's charges to a warehouse (by default a fresh one) unless one breaks a rule; the violations."""
    return changes.insert_received_charges(spark, _warehouse(spark, root), day, _club(spark, path))


def settle_pending_transactions(spark, path, root=None) -> DataFrame:
    return changes.settle_pending(spark, _warehouse(spark, root), _club(spark, path))


def refresh_income_summary(spark, path, since=INCOME_SINCE, root=None) -> DataFrame:
    """Bring the income summary of a warehouse (by default a fresh one) up to date; the months that changed."""
    return income_summary.refresh_income_summary(spark, _warehouse(spark, root), since, _club(spark, path))


def lapse_inactive_members(spark, path, as_of=AS_OF, root=None) -> DataFrame:
    return changes.lapse_members(spark, _warehouse(spark, root), as_of, _club(spark, path))


def update_paid_members(spark, path, where=None, values=None, as_of=HISTORY_END, root=None) -> DataFrame:
    """Update a warehouse (by default a fresh one) through the current-paid-members report; the changed report rows.

    By default: monthly members who joined before 2016 move to the yearly
    plan (a move between paid plans, which the report allows).
    """
    if where is None:
        where = (F.col("subscription_level") == 4) & (F.col("join_date") < F.lit(UPGRADE_JOINED_BEFORE))
    if values is None:
        values = {"subscription_level": F.lit(2)}
    return changes.update_paid_members(spark, _warehouse(spark, root), where, values, as_of, _club(spark, path))


def load_warehouse(spark, path, root=None, as_of=HISTORY_END) -> DataFrame:
    """Load every raw table into a warehouse (by default a fresh one under the checkpoint folder)."""
    return loads.load_warehouse(spark, path, _warehouse(spark, root), as_of)


def load_payment_accounts(spark, path, root=None) -> DataFrame:
    """Load cards, bank and online accounts into one table (by default in a fresh warehouse)."""
    return intake_writes.publish_payment_accounts(spark, path, _warehouse(spark, root))


def load_member_logins(spark, path, root=None) -> DataFrame:
    """Load one valid login a member (by default into a fresh warehouse)."""
    return intake_writes.publish_member_logins(spark, path, _warehouse(spark, root))


def load_series(spark, path, root=None) -> DataFrame:
    """Load the lecture series and link events to them (by default in a fresh warehouse)."""
    return intake_writes.publish_series(spark, path, _warehouse(spark, root))


def catch_up_billing(spark, path, first=BACKFILL_FIRST, last=BACKFILL_LAST, root=None) -> DataFrame:
    """Bill the renewals missed in the range by calendar periods into a warehouse (by default a fresh one)."""
    return billing_run.run_catch_up(spark, _warehouse(spark, root), first, last, _club(spark, path)).select(
        "member_id", F.col("billing_date").alias("due_date"), F.col("plan_price").alias("amount"), "status", "tran_id"
    )


def retry_failed_payments(spark, path, as_of=AS_OF, days=DUNNING_DAYS, root=None) -> DataFrame:
    """Charge failed billings on another account, in a warehouse (by default a fresh one)."""
    return retry_writes.retry_failed_payments(spark, _warehouse(spark, root), as_of, days, _club(spark, path))


# ---------------------------------------------------------------- streams


def _stream_folders(spark, label):
    base = scratch_path(spark, label)
    return f"{base}/sink", f"{base}/checkpoint"


def charge_feed_stream(spark, path, sink=None, checkpoint=None) -> DataFrame:
    """Stream the charge feed into a sink (by default a fresh one) and return its rows."""
    if sink is None:
        sink, checkpoint = _stream_folders(spark, "charge-feed")
    return feeds.charge_feed_stream(spark, path, sink, checkpoint)


def screen_charges_stream(spark, path, sink=None, checkpoint=None) -> DataFrame:
    """Check every charge as it arrives, and keep bad ones apart (by default in a fresh sink)."""
    if sink is None:
        sink, checkpoint = _stream_folders(spark, "screened-charges")
    return screening.screen_charges_stream(spark, path, sink, checkpoint)


def monthly_income_stream(spark, path, sink=None, checkpoint=None) -> DataFrame:
    if sink is None:
        sink, checkpoint = _stream_folders(spark, "monthly-income")
    return feeds.monthly_income_stream(spark, path, sink, checkpoint)


def attendance_stream(spark, path, sink=None, checkpoint=None) -> DataFrame:
    if sink is None:
        sink, checkpoint = _stream_folders(spark, "attendance")
    return feeds.attendance_stream(spark, path, sink, checkpoint)


# ---------------------------------------------------------------- models and forecasts

RECOMMENDATIONS_PER_MEMBER = 3
FORECAST_DAYS = 90


def lapse_risk_model(spark, path, as_of=AS_OF) -> DataFrame:
    return lapse_model.lapse_risk_model(_club(spark, path), as_of)


def event_recommendations(spark, path, as_of=AS_OF, k=RECOMMENDATIONS_PER_MEMBER) -> DataFrame:
    return recommendations.event_recommendations(_club(spark, path), as_of, k)


def renewal_forecast(spark, path, as_of=AS_OF, days=FORECAST_DAYS) -> DataFrame:
    first = as_of + dt.timedelta(days=1)
    return billing.renewal_forecast(_club(spark, path), first, as_of + dt.timedelta(days=days))


# ---------------------------------------------------------------- SQL twins

_LEVELS = {
    "renewals_monthly": (4,),
    "renewals_quarterly": (3,),
    "renewals_yearly": (2,),
    "renewals_two_year": (1,),
    "renewal_list": (1, 2, 3, 4),
}


def reference_sql() -> dict[str, str]:
    """DuckDB SQL stating each job's result at its standing parameters.

    Tables are expected as views named after them. Jobs whose result SQL
    cannot state plainly (sketches, graphs, writes) have no entry.
    """
    span = {"begin": HISTORY_BEGIN, "end": HISTORY_END}
    out = {
        "monthly_income": render(reports.MONTHLY_INCOME_SQL, **span),
        "new_signups": render(reports.NEW_SIGNUPS_SQL, begin=HISTORY_BEGIN, end=SIGNUP_END),
        "event_attendance": render(reports.EVENT_ATTENDANCE_SQL, begin=HISTORY_BEGIN, end=EVENTS_END),
        "member_birthdays": render(reports.MEMBER_BIRTHDAYS_SQL, as_of=AS_OF),
        "current_member_contact": reports.CURRENT_MEMBER_CONTACT_SQL,
        "member_emails": reports.MEMBER_EMAILS_SQL,
        "all_events": reports.ALL_EVENTS_SQL,
        "current_paid_members": reports.CURRENT_PAID_MEMBERS_SQL,
        "member_ledger": reports.LAPSED_MEMBER_LEDGER_SQL,
        "attendance_counts": reports.ATTENDANCE_COUNTS_SQL,
        "interest_catalog": topics.INTEREST_CATALOG_SQL,
        "member_interest_list": topics.MEMBER_INTEREST_LIST_SQL,
        "event_topic_list": topics.EVENT_TOPIC_LIST_SQL,
        "attendance_by_topic": topics.ATTENDANCE_BY_TOPIC_SQL,
        "check_unique_interests": topics.CHECK_UNIQUE_INTERESTS_SQL,
        "renewal_list_calendar": render(renewals.RENEWAL_LIST_CALENDAR_SQL, as_of=AS_OF),
        "payment_routing": render(
            renewals.PAYMENT_ROUTING_SQL, as_of=AS_OF, levels=(1, 2, 3, 4)
        ),
        "bill_renewals": render(billing.BILL_RENEWALS_SQL, as_of=AS_OF),
        "bill_transactions": render(billing.BILL_TRANSACTIONS_SQL, as_of=AS_OF),
        "bill_charges": render(billing.BILL_CHARGES_SQL, as_of=AS_OF),
        "assign_identity": identity.ASSIGN_IDENTITY_SQL,
        "check_not_null": rules.CHECK_NOT_NULL_SQL,
        "check_value_bounds": rules.CHECK_VALUE_BOUNDS_SQL,
        "check_primary_keys": rules.CHECK_PRIMARY_KEYS_SQL,
        "check_foreign_keys": rules.CHECK_FOREIGN_KEYS_SQL,
        "check_domains": rules.CHECK_DOMAINS_SQL,
        "check_member_dates": render(rules.CHECK_MEMBER_DATES_SQL, as_of=AS_OF),
        "check_stated_invariants": rules.CHECK_STATED_INVARIANTS_SQL,
        "check_online_accounts": rules.CHECK_ONLINE_ACCOUNTS_SQL,
        "check_bank_accounts": rules.CHECK_BANK_ACCOUNTS_SQL,
        "check_charge_accounts": rules.CHECK_CHARGE_ACCOUNTS_SQL,
        "check_expired_cards": render(rules.CHECK_EXPIRED_CARDS_SQL, as_of=AS_OF, since=EXPIRED_SINCE),
        "check_series_admins": rules.CHECK_SERIES_ADMINS_SQL,
        "result_charge_mismatch": analytics.RESULT_CHARGE_MISMATCH_SQL,
        "double_billed_members": analytics.DOUBLE_BILLED_MEMBERS_SQL,
        "charge_retry_profile": analytics.CHARGE_RETRY_PROFILE_SQL,
        "member_lifetime_value": analytics.MEMBER_LIFETIME_VALUE_SQL,
        "revenue_by_plan_month": analytics.REVENUE_BY_PLAN_MONTH_SQL,
        "load_payment_accounts": intake.PAYMENT_ACCOUNTS_SQL,
        "load_member_logins": intake.MEMBER_LOGINS_SQL,
        "load_series": intake.LECTURE_SERIES_SQL,
        "earned_income": analytics.EARNED_INCOME_SQL,
        "membership_history": membership.MEMBERSHIP_HISTORY_SQL,
        "monthly_churn": membership.MONTHLY_CHURN_SQL,
        "membership_survival": membership.MEMBERSHIP_SURVIVAL_SQL,
        "retry_failed_payments": render(
            retries.RETRY_FAILED_PAYMENTS_SQL, as_of=AS_OF, start=AS_OF - dt.timedelta(days=DUNNING_DAYS)
        ),
        "topic_affinity": topics.TOPIC_AFFINITY_SQL,
        "cohort_retention": analytics.COHORT_RETENTION_SQL,
        "decline_rate_by_card_type": analytics.DECLINE_RATE_BY_CARD_TYPE_SQL,
        "duplicate_successful_charges": analytics.DUPLICATE_SUCCESSFUL_CHARGES_SQL,
        "members_without_payment_method": analytics.MEMBERS_WITHOUT_PAYMENT_METHOD_SQL,
        "email_case_collisions": analytics.EMAIL_CASE_COLLISIONS_SQL,
        "membership_by_plan": analytics.MEMBERSHIP_BY_PLAN_SQL,
        "duplicate_member_candidates": analytics.DUPLICATE_MEMBER_CANDIDATES_SQL,
        "staff_event_load": analytics.STAFF_EVENT_LOAD_SQL,
        "series_summary": analytics.SERIES_SUMMARY_SQL,
        "member_activity_summary": analytics.MEMBER_ACTIVITY_SUMMARY_SQL,
        "attendance_before_join": analytics.ATTENDANCE_BEFORE_JOIN_SQL,
        "pending_aging": render(
            analytics.PENDING_AGING_SQL, as_of=AS_OF,
            cutoff=AS_OF - dt.timedelta(days=PENDING_MIN_DAYS),
        ),
        "dunning_list": render(
            analytics.DUNNING_LIST_SQL, as_of=AS_OF, start=AS_OF - dt.timedelta(days=DUNNING_DAYS)
        ),
        "cards_expiring_soon": render(
            analytics.CARDS_EXPIRING_SOON_SQL, as_of=AS_OF,
            until=AS_OF + dt.timedelta(days=EXPIRY_WINDOW_DAYS),
        ),
        "top_accounts_by_charges": render(analytics.TOP_ACCOUNTS_BY_CHARGES_SQL, k=TOP_ACCOUNTS),
        "scan_typed_tables": ingest.SCAN_TYPED_TABLES_SQL,
        "series_retention": analytics.SERIES_RETENTION_SQL,
        "failed_payment_recovery": render(analytics.FAILED_PAYMENT_RECOVERY_SQL, days=RECOVERY_DAYS),
        "charge_feed_stream": feeds.CHARGE_FEED_STREAM_SQL,
        "monthly_income_stream": feeds.MONTHLY_INCOME_STREAM_SQL,
        "attendance_stream": feeds.ATTENDANCE_STREAM_SQL,
        "ingest_members": render(ingest.INGEST_MEMBERS_SQL, as_of=AS_OF),
        "ingest_charge_feed": ingest.INGEST_CHARGE_FEED_SQL,
        "validated_insert_charges": render(updates.VALIDATED_INSERT_CHARGES_SQL, day=INSERT_DAY),
        "refresh_income_summary": render(income_summary.REFRESH_INCOME_SQL, since=INCOME_SINCE),
        "screen_charges_stream": screening.SCREEN_CHARGES_SQL,
        "settle_pending_transactions": updates.SETTLE_PENDING_TRANSACTIONS_SQL,
        "lapse_inactive_members": render(updates.LAPSE_INACTIVE_MEMBERS_SQL, as_of=AS_OF),
        "top_events_by_attendance": render(analytics.TOP_EVENTS_BY_ATTENDANCE_SQL, k=TOP_EVENTS),
    }
    for name, levels in _LEVELS.items():
        out[name] = render(renewals.RENEWAL_LIST_SQL, as_of=AS_OF, levels=levels)
    return out
