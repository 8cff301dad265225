"""Column expressions shared by every job.

The raw tables arrive as typed by people: member ids in mixed case with
padding, dates as text in two layouts, coded values with stray case and
spaces. These helpers turn such columns into comparable values. All of them
are plain Spark expressions, so they stay inside whole-stage code generation
and can be pushed into joins and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The two layouts in which dates are typed into the member sheet.
US_DATE = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Allowed values of the coded columns, in their declared spelling.
TRANSACTION_RESULTS = ("Approved", "Declined", "Invalid Card", "Invalid Account", "Pending")
ACCOUNT_TYPES = ("Bank", "PayPal", "Swipe", "Google Wallet")
STAFF_TYPES = ("Organizer", "Admin", "Employee")
PHONE_TYPES = ("Home", "Cell", "Work")

FAILED_RESULTS = ("Declined", "Invalid Card", "Invalid Account")
ONLINE_ACCOUNT_TYPES = ("PayPal", "Swipe", "Google Wallet")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def member_key(c: str | Column) -> Column:
    """Member id as compared across tables: trimmed and upper-cased."""
    return F.upper(F.trim(col(c)))


def club_date(c: str | Column) -> Column:
    """Parse a typed date (MM-dd-yyyy or yyyy-MM-dd); null unless a real day. Dates stay as they are.

    The layout is checked by shape first, because the date parser alone
    would accept single-digit months in one layout and not the other.
    """
    c = col(c).cast("string")
    return (
        F.when(c.rlike(US_DATE), F.try_to_date(c, "MM-dd-yyyy"))
        .when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))
    )


def code_key(c: str | Column) -> Column:
    """Coded value compared ignoring case and surrounding spaces."""
    return F.lower(F.trim(col(c)))


def text_key(c: str | Column) -> Column:
    """Text compared ignoring case and trailing spaces (the store's collation)."""
    return F.lower(F.rtrim(col(c)))


def is_code(c: str | Column, value: str) -> Column:
    return code_key(c) == F.lit(value.lower())


def in_codes(c: str | Column, values) -> Column:
    return code_key(c).isin([v.lower() for v in values])


def month_start(c: str | Column) -> Column:
    """First day of the month of a date, as a date."""
    return F.trunc(col(c), "month")


def fill_months(monthly: DataFrame) -> DataFrame:
    """Add the months that are missing between the first and last `month`, with 0 in all other columns."""
    span = monthly.agg(F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH")).alias("months"))
    return span.select(F.explode("months").alias("month")).join(monthly, "month", "left").fillna(0)


def month_index(c: str | Column) -> Column:
    """Months since year zero; differences give calendar month distances."""
    c = col(c)
    return F.year(c) * 12 + F.month(c) - 1


def month_distance(later: str | Column, earlier: str | Column) -> Column:
    """12 x year difference + month difference, ignoring the day."""
    return month_index(later) - month_index(earlier)


def topic_key(c: str | Column) -> Column:
    """Topic name normalised for matching: trimmed, inner spaces collapsed, lower-cased."""
    return F.lower(topic_spelling(c))


def topic_spelling(c: str | Column) -> Column:
    """Topic name as a catalogue spelling: trimmed, inner spaces collapsed."""
    return F.regexp_replace(F.trim(col(c)), " +", " ")


def coin(member_id: str | Column, day: str | Column) -> Column:
    """Repeatable fair coin for a charge outcome.

    True when the first hex digit of md5(member_id || yyyy-MM-dd) is 0-7.
    """
    digest = F.md5(F.concat(col(member_id), F.date_format(col(day), "yyyy-MM-dd")))
    return F.substring(digest, 1, 1).isin(list("01234567"))
