"""Column expressions shared by the silver tables and the reports.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Site status title that marks a planned site; every other value counts as active.
PLANNED_STATUS_TITLE = "Planned For Future Date"

# Current-type titles as the feed delivers them.
AC_CURRENT_TITLES = ("AC (Single-Phase)", "AC (Three-Phase)")
DC_CURRENT_TITLE = "DC"

# Power bands: upper bound in kW (inclusive) and label, first match wins.
POWER_BANDS = (
    (7, "Slow (<= 7 kW)"),
    (22, "Fast (> 7 kW and <= 22 kW)"),
    (50, "Rapid (> 22 kW and <= 50 kW)"),
)
# Label for everything above the last bound, and for unknown power.
TOP_POWER_BAND = "Ultra-Rapid (> 50 kW)"

# Ratings at or above this absolute value cannot be stored as DECIMAL(7,2).
POWER_KW_LIMIT = 100000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def status_class(title) -> Column:
    """'PLANNED' for a planned site, otherwise (null included) 'ACTIVE'."""
    return F.when(_col(title) == F.lit(PLANNED_STATUS_TITLE), F.lit("PLANNED")).otherwise(
        F.lit("ACTIVE"))


def current_type_class(power_type) -> Column:
    """'AC', 'DC' or 'Unknown' (null included) from a current-type title."""
    c = _col(power_type)
    return (F.when(c.isin(*AC_CURRENT_TITLES), F.lit("AC"))
            .when(c == F.lit(DC_CURRENT_TITLE), F.lit("DC"))
            .otherwise(F.lit("Unknown")))


def power_band(power_kw) -> Column:
    """Power band label; null power falls through to the top band."""
    c = _col(power_kw)
    expr = None
    for bound, label in POWER_BANDS:
        expr = (F.when(c <= bound, F.lit(label)) if expr is None
                else expr.when(c <= bound, F.lit(label)))
    return expr.otherwise(F.lit(TOP_POWER_BAND))


def address_concat(line1, line2) -> Column:
    """Address line 1, a space, line 2; null when either line is null."""
    return F.concat(_col(line1), F.lit(" "), _col(line2))


def month_bucket(date_col) -> Column:
    """First instant (UTC session) of the month, as a timestamp."""
    return F.date_trunc("month", _col(date_col).cast("timestamp"))


def planned_date(text) -> Column:
    """Date of an ISO text whose first ten characters are a valid YYYY-MM-DD."""
    c = _col(text)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"),
                  F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


def power_decimal(power_kw) -> Column:
    """PowerKW as DECIMAL(7,2), half-up; null when null or out of range."""
    c = _col(power_kw)
    return F.when(F.abs(c) < POWER_KW_LIMIT, c.try_cast("decimal(7,2)"))


def int_or_null(c) -> Column:
    """BIGINT -> INT, null when the value does not fit."""
    return _col(c).try_cast("int")


def int_id(c) -> Column:
    """BIGINT id -> INT; an id that does not fit stops the job, as its rows would be lost."""
    c = _col(c)
    return F.when(c.isNotNull() & c.try_cast("int").isNull(),
                  F.raise_error(F.concat(F.lit("id beyond the INT range: "), c.cast("string"))).cast("int")) \
        .otherwise(c.try_cast("int"))


def audit_timestamp(run_ts: str | Column | None) -> Column:
    """The run's timestamp: a fixed UTC instant or a column when given, else the query time."""
    if run_ts is None:
        return F.current_timestamp()
    return F.lit(run_ts).cast("timestamp")


def iso_text(ts) -> Column:
    """A timestamp as ISO 8601 text in UTC with a 'Z' suffix."""
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def is_us(country_col, code: str = "US") -> Column:
    """Exact, case-sensitive country filter."""
    return _col(country_col) == F.lit(code)
