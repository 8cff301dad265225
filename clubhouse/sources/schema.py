"""Declared model of the club's twelve raw tables.

Each table has a Spark schema (as the raw files carry it), a primary key, the
columns that must be filled, declared text lengths, coded-value domains and
foreign keys. The integrity rules, the typed scan and the warehouse load are
all driven from these specs, so a new rule or column is added here once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

from clubhouse.functions.columns import (
    ACCOUNT_TYPES,
    PHONE_TYPES,
    STAFF_TYPES,
    TRANSACTION_RESULTS,
)

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
D = T.DateType()
B = T.BooleanType()
MONEY = T.DecimalType(19, 4)


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SERIES = _schema(
    ("series_id", L),
    ("series_title", S),
    ("start_date", D),
    ("end_date", D),
    ("admin_id", L),
    ("series_description", S),
)


@dataclass(frozen=True)
class ForeignKey:
    column: str  # child column (a dotted path for nested fields)
    parent: str  # parent table
    parent_column: str
    member_id: bool = False  # compare as member ids (trimmed, upper-cased)


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...]
    optional: tuple[str, ...] = ()  # columns that may be null
    row_key: tuple[str, ...] = ()  # columns that identify a row in reports
    lengths: dict[str, int] = field(default_factory=dict)
    ranges: dict[str, tuple[int, int]] = field(default_factory=dict)
    domains: dict[str, tuple[str, ...]] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()
    dates: tuple[str, ...] = ()  # dates that arrive as text and are stored as dates
    month_of: str | None = None  # the warehouse stores the rows of each month of this date apart

    @property
    def stored_schema(self) -> T.StructType:
        """The table's schema in the warehouse."""
        return T.StructType([T.StructField(f.name, D, True) if f.name in self.dates else f for f in self.schema.fields])

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def required(self) -> list[str]:
        return [c for c in self.columns if c not in self.optional]

    @property
    def report_key(self) -> tuple[str, ...]:
        return self.row_key or (self.columns[0],)


MEMBER_FK = ForeignKey("member_id", "members", "member_id", member_id=True)

TABLES: dict[str, TableSpec] = {}


def _add(spec: TableSpec) -> None:
    TABLES[spec.name] = spec


_add(TableSpec(
    "subscription_types",
    _schema(("sub_id", I), ("sub_type", S), ("plan_price", MONEY)),
    key=("sub_id",),
    lengths={"sub_type": 20},
))
_add(TableSpec(
    "event_staff",
    _schema(
        ("staff_id", L), ("staff_type", S), ("staff_first_name", S), ("staff_middle_name", S),
        ("staff_last_name", S), ("staff_email", S), ("staff_phone", S),
    ),
    key=("staff_id",),
    optional=("staff_middle_name",),
    lengths={
        "staff_type": 20, "staff_first_name": 20, "staff_middle_name": 20,
        "staff_last_name": 20, "staff_email": 70, "staff_phone": 15,
    },
    domains={"staff_type": STAFF_TYPES},
))
_add(TableSpec(
    "members",
    _schema(
        ("member_id", S), ("first_name", S), ("middle_name", S), ("last_name", S),
        ("gender", S), ("birth_date", S), ("join_date", S), ("subscription_level", I),
        ("is_current", B), ("notes", S), ("interests", T.ArrayType(S, True)),
    ),
    key=("member_id",),
    optional=("middle_name", "notes"),
    lengths={"member_id": 10, "first_name": 20, "middle_name": 20, "last_name": 20, "gender": 2},
    foreign_keys=(ForeignKey("subscription_level", "subscription_types", "sub_id"),),
    dates=("birth_date", "join_date"),
))
_add(TableSpec(
    "addresses",
    _schema(
        ("address_id", L), ("member_id", S), ("mail_address", S), ("bill_address", S),
        ("city", S), ("state", S), ("zip_code", S),
    ),
    key=("address_id", "member_id"),
    optional=("bill_address", "city", "state", "zip_code"),
    lengths={
        "member_id": 10, "mail_address": 50, "bill_address": 50, "city": 25,
        "state": 20, "zip_code": 10,
    },
    foreign_keys=(MEMBER_FK,),
))
_add(TableSpec(
    "member_email",
    _schema(("email", S), ("member_id", S)),
    key=("email",),
    optional=("member_id",),
    lengths={"email": 70, "member_id": 10},
    foreign_keys=(MEMBER_FK,),
))
_add(TableSpec(
    "member_phone",
    _schema(("phone_number", S), ("member_id", S), ("phone_type", S)),
    key=("phone_number", "member_id"),
    optional=("phone_type",),
    row_key=("phone_number", "member_id"),
    lengths={"phone_number": 15, "member_id": 10, "phone_type": 5},
    domains={"phone_type": PHONE_TYPES},
    foreign_keys=(MEMBER_FK,),
))
_add(TableSpec(
    "card_payment",
    _schema(
        ("card_id", L), ("member_id", S), ("card_type", S), ("card_number", S),
        ("security_code", T.ShortType()), ("expiration_date", D),
    ),
    key=("card_id", "member_id"),
    lengths={"member_id": 10, "card_type": 60, "card_number": 70},
    ranges={"security_code": (0, 9999)},
    foreign_keys=(MEMBER_FK,),
))
_add(TableSpec(
    "other_payment",
    _schema(
        ("account_id", L), ("member_id", S), ("account_type", S), ("account_number", S),
        ("account_email", S),
    ),
    key=("account_id",),
    optional=("account_number", "account_email"),
    lengths={"member_id": 10, "account_type": 20, "account_number": 15, "account_email": 70},
    domains={"account_type": ACCOUNT_TYPES},
    foreign_keys=(MEMBER_FK,),
))
_add(TableSpec(
    "member_transactions",
    _schema(("tran_id", L), ("transaction_date", D), ("member_id", S), ("result", S)),
    key=("tran_id",),
    lengths={"member_id": 10, "result": 15},
    domains={"result": TRANSACTION_RESULTS},
    foreign_keys=(MEMBER_FK,),
    month_of="transaction_date",
))
_add(TableSpec(
    "account_charges",
    _schema(
        ("charge_id", L), ("tran_id", L), ("charge_date", D), ("charge_total", MONEY),
        ("account_identification", S), ("success", B), ("received_at", T.TimestampNTZType()),
    ),
    key=("charge_id", "tran_id"),
    lengths={"account_identification": 70},
    foreign_keys=(ForeignKey("tran_id", "member_transactions", "tran_id"),),
    month_of="charge_date",
))
_add(TableSpec(
    "club_events",
    _schema(
        ("event_id", L), ("event_title", S), ("series", SERIES), ("organizer_id", L),
        ("event_date", D), ("event_description", S), ("topics", T.ArrayType(S, True)),
    ),
    key=("event_id",),
    optional=("series", "event_description"),
    lengths={"event_title": 100},
    foreign_keys=(
        ForeignKey("organizer_id", "event_staff", "staff_id"),
        ForeignKey("series.admin_id", "event_staff", "staff_id"),
    ),
))
_add(TableSpec(
    "member_events",
    _schema(("member_id", S), ("event_id", L)),
    key=("member_id", "event_id"),
    row_key=("member_id", "event_id"),
    lengths={"member_id": 10},
    foreign_keys=(MEMBER_FK, ForeignKey("event_id", "club_events", "event_id")),
))

# Parents before children: the order in which a load must publish tables.
LOAD_ORDER = tuple(TABLES)

# The membership log is only read: no load or integrity rule covers it.
MEMBERSHIP_CHANGES = TableSpec(
    "membership_changes",
    _schema(("change_id", L), ("member_id", S), ("changed_on", D), ("change", S)),
    key=("change_id",),
)

# Logins are loaded by a job of their own.
MEMBER_LOGIN_INFO = TableSpec(
    "member_login_info",
    _schema(("pass_id", L), ("member_id", S), ("login", S), ("password_hash", S), ("change_date", D)),
    key=("pass_id",),
)
