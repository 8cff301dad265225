"""The strict date reading matches a plain-Python reading of the same texts."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from clubhouse.functions.columns import club_date

US = re.compile(r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$")
ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def python_date(text):
    if text is None:
        return None
    try:
        if US.match(text):
            return dt.datetime.strptime(text, "%m-%d-%Y").date()
        if ISO.match(text):
            return dt.datetime.strptime(text, "%Y-%m-%d").date()
    except ValueError:
        return None
    return None


def typed(y, m, d, layout, pad):
    core = f"{m:02d}-{d:02d}-{y:04d}" if layout == "us" else f"{y:04d}-{m:02d}-{d:02d}"
    return pad + core


texts = st.one_of(
    st.builds(
        typed,
        st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32),
        st.sampled_from(["us", "iso"]), st.sampled_from(["", "", "", " "]),
    ),
    st.text(alphabet="0123456789-/ ", max_size=12),
    st.none(),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(texts, min_size=50, max_size=200))
def test_club_date_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r["d"] for r in df.select(club_date("s").alias("d")).collect()]
    assert got == [python_date(v) for v in values]
