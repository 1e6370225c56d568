"""Column expressions shared by the operators.

Everything here builds plain ``Column`` objects, so it stays inside
whole-stage code generation; there are no Python UDFs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid panel date text: four-digit year, two-digit month and day.
PANEL_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Valid form date text: four-digit year, month and day of one or two digits.
FORM_DATE_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"
# A signed integer with optional surrounding whitespace.
INTEGER_TEXT_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
# A signed decimal with optional fraction and exponent (already trimmed).
DECIMAL_TEXT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

MICROS_PER_DAY = 86_400_000_000


def parse_panel_date(text: Column) -> Column:
    """``YYYY-MM-DD`` naming a real calendar day, else NULL."""
    return F.when(text.rlike(PANEL_DATE_PATTERN), text.try_cast("date"))


def parse_form_date(text: Column) -> Column:
    """``YYYY-M-D`` with one- or two-digit month and day naming a real day, else NULL."""
    year = F.regexp_extract(text, FORM_DATE_PATTERN, 1)
    month = F.lpad(F.regexp_extract(text, FORM_DATE_PATTERN, 2), 2, "0")
    day = F.lpad(F.regexp_extract(text, FORM_DATE_PATTERN, 3), 2, "0")
    padded = F.concat_ws("-", year, month, day)
    return F.when(text.rlike(FORM_DATE_PATTERN), padded.try_cast("date"))


def utc_date(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def strip_text(text: Column) -> Column:
    """Remove leading and trailing whitespace of any kind (tabs, newlines, wide spaces)."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def clean_note(text: Column, max_chars: int = 500) -> Column:
    """Strip, keep the first ``max_chars`` characters, and turn an empty note into NULL."""
    cut = F.substring(strip_text(text), 1, max_chars)
    return F.when(cut != "", cut)


def floor_div(num: Column, den: Column) -> Column:
    """Exact integer floor division of two non-negative integral columns."""
    num = num.cast("long")
    den = den.cast("long")
    return ((num - F.pmod(num, den)) / den).cast("long")


def exact_pct(num: Column, den: Column, digits: int = 2) -> Column:
    """``100 * num / den`` rounded half away from zero from the exact ratio, as double.

    Integer arithmetic keeps the tie-breaking exact; NULL when ``den`` is 0.
    """
    scale = 10 ** (digits + 2)
    numerator = num.cast("long") * F.lit(2 * scale) + den.cast("long")
    rounded = floor_div(numerator, den.cast("long") * F.lit(2))
    return F.when(den > 0, rounded / F.lit(float(10**digits)))


def exact_ratio(num: Column, den: Column, digits: int) -> Column:
    """``num / den`` rounded half away from zero from the exact ratio, as double."""
    scale = 10**digits
    numerator = num.cast("long") * F.lit(2 * scale) + den.cast("long")
    rounded = floor_div(numerator, den.cast("long") * F.lit(2))
    return F.when(den > 0, rounded / F.lit(float(scale)))


def exact_mean(total: Column, count: Column, digits: int = 4) -> Column:
    """Exact decimal mean ``total / count`` rounded half away from zero, as decimal(38, digits)."""
    return F.round(total / F.when(count > 0, count.cast("decimal(20,0)")), digits).cast(
        f"decimal(38,{digits})"
    )


def decimal_sum(total: Column, digits: int = 2) -> Column:
    """A decimal sum rounded half away from zero, as decimal(38, digits)."""
    return F.round(total, digits).cast(f"decimal(38,{digits})")


def safe_corr(x: Column, y: Column) -> Column:
    """Pearson correlation that is NULL instead of an error for constant input."""
    x = x.cast("double")
    y = y.cast("double")
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def rain_band(precpt: Column) -> Column:
    """Rainfall band; first match wins, so negative rain lands in Light Rain."""
    return (
        F.when(precpt == 0, "No Rain")
        .when(precpt <= 2, "Light Rain")
        .when(precpt <= 5, "Moderate Rain")
        .when(precpt.isNotNull(), "Heavy Rain")
    )


def temperature_band(temp: Column) -> Column:
    return (
        F.when(temp < 18, "Cool")
        .when(temp < 23, "Moderate")
        .when(temp < 27, "Warm")
        .when(temp.isNotNull(), "Hot")
    )


def humidity_level(humidity: Column) -> Column:
    return (
        F.when(humidity < 50, "Low")
        .when(humidity < 70, "Medium")
        .when(humidity.isNotNull(), "High")
    )


def iso_weekday(dt: Column) -> Column:
    """Monday 1 to Sunday 7."""
    return F.weekday(dt) + 1


def tier_order(tier: Column) -> Column:
    """Sort position of a HIGH / MEDIUM / LOW tier (HIGH first)."""
    return F.when(tier == "HIGH", 0).when(tier == "MEDIUM", 1).when(tier == "LOW", 2).otherwise(3)
