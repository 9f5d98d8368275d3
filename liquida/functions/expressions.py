"""Column expressions shared by the settlement jobs.

All money arithmetic stays in decimals: ``round`` on a decimal rounds halves away from
zero, which is the rule the settlements use, and doubles would turn 50 x 0.29 into 14.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from liquida.sources.tables import MONEY, RATE


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column) -> Column:
    """Cast to ``decimal(18,2)``."""
    return col(c).cast(MONEY)


def round_units(c: str | Column) -> Column:
    """Round a decimal amount to whole units, halves away from zero, as money."""
    return F.round(col(c), 0).cast(MONEY)


def apply_rate(amount: str | Column, rate: str | Column) -> Column:
    """``round(amount * rate)`` in exact decimals; NULL when either side is NULL."""
    return round_units(col(amount) * col(rate))


def percent_to_rate(pct: str | Column) -> Column:
    """A whole percent (``4.5``) as an exact fraction (``0.045``)."""
    return col(pct) * F.lit(0.01).cast("decimal(3,2)")


def as_rate(c: str | Column) -> Column:
    return col(c).cast(RATE)


def concat_text(*parts: str | Column, sep: str = " ") -> Column:
    """Join text with ``sep``; a NULL part counts as empty text and keeps its separators."""
    return F.concat_ws(sep, *[F.coalesce(col(p).cast("string"), F.lit("")) for p in parts])


def number_to_text(c: str | Column) -> Column:
    """A decimal in plain digits without trailing fractional zeros or a trailing point."""
    text = col(c).cast("string")
    stripped = F.regexp_replace(F.regexp_replace(text, r"0+$", ""), r"\.$", "")
    return F.when(text.contains("."), stripped).otherwise(text)


def start_of_day(day: dt.date) -> Column:
    """Midnight of ``day`` as a wall-clock timestamp, comparable with the stored load times in
    any session time zone."""
    return F.to_timestamp_ntz(F.lit(f"{day.isoformat()} 00:00:00"))


def following_month_day(date: str | Column, day: int) -> Column:
    """Midnight of ``day`` in the month after ``date``, as a wall-clock timestamp."""
    return F.date_add(F.add_months(F.trunc(col(date), "month"), 1), day - 1).cast("timestamp_ntz")


def tenure_years(as_of: dt.date, start: str | Column, rounding: str = "trunc") -> Column:
    """Whole years between ``start`` and ``as_of``: months_between / 12, truncated toward zero
    (``rounding="trunc"``) or rounded half up (``rounding="round"``)."""
    years = F.months_between(F.lit(as_of), col(start), False) / F.lit(12)
    if rounding == "round":
        return F.round(years, 0).cast("bigint")
    if rounding != "trunc":
        raise ValueError(f"rounding must be 'trunc' or 'round', not {rounding!r}")
    return years.cast("bigint")


# Period labels used by the jobs: month and year run together, or joined by '-' or '/'.
PERIOD_FORMATS = {"MMYYYY": "", "MM-YYYY": "-", "MM/YYYY": "/"}


@dataclass(frozen=True)
class Period:
    """One calendar month."""

    year: int
    month: int

    @property
    def start(self) -> dt.date:
        return dt.date(self.year, self.month, 1)

    @property
    def end(self) -> dt.date:
        """First day of the next month (exclusive bound)."""
        return dt.date(self.year + self.month // 12, self.month % 12 + 1, 1)

    def label(self, fmt: str = "MM-YYYY") -> str:
        return f"{self.month:02d}{PERIOD_FORMATS[fmt]}{self.year:04d}"

    def contains(self, c: str | Column) -> Column:
        """Range test on a date column, so Parquet min/max statistics can skip row groups."""
        return (col(c) >= F.lit(self.start)) & (col(c) < F.lit(self.end))


def parse_period(text: str, fmt: str = "MM-YYYY") -> Period:
    """Parse a month label such as ``062024``, ``02-2024`` or ``08/2023``."""
    sep = re.escape(PERIOD_FORMATS[fmt])
    m = re.fullmatch(rf"(\d{{2}}){sep}(\d{{4}})", text or "")
    if not m or not 1 <= int(m.group(1)) <= 12:
        raise ValueError(f"period {text!r} does not match {fmt}")
    return Period(int(m.group(2)), int(m.group(1)))


# A valid MM-YYYY label: month 01 to 12 and a four-digit year.
PERIOD_LABEL_PATTERN = r"^(0[1-9]|1[0-2])-[0-9]{4}$"


def parse_day_month_year(text: str | Column, sep: str = "-") -> Column:
    """Day-month-year text, padded or not (``5-3-2021`` or ``05-03-2021``), as a date; text
    that is not such a date gives NULL instead of failing the job."""
    return F.try_to_date(col(text), f"d{sep}M{sep}yyyy")


def stamp_context(df, routine: str | None = None, user: str | None = None, at: dt.datetime | None = None):
    """Add who and when, and which routine if given, to the rows that it produced (audit columns)."""
    stamps = {"registrado_en": F.lit(at) if at is not None else F.current_timestamp(),
              "usuario": F.lit(user) if user is not None else F.current_user()}
    return df.withColumns(stamps if routine is None else {**stamps, "rutina": F.lit(routine)})
