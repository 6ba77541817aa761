"""Column expressions shared by the operators.

All of these stay inside Spark's generated code: no Python runs per row.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_NOW = datetime(2026, 10, 1, tzinfo=timezone.utc)

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_lit(now: datetime) -> Column:
    """A timestamp literal for `now`; naive datetimes are taken as UTC."""
    if now.tzinfo is None:
        now = now.replace(tzinfo=timezone.utc)
    return F.lit(now).cast("timestamp")


def utc_today(now: datetime):
    if now.tzinfo is None:
        now = now.replace(tzinfo=timezone.utc)
    return now.astimezone(timezone.utc).date()


def non_empty(c) -> Column:
    """True when the text is present and not the empty string (blanks count as present)."""
    c = col(c)
    return c.isNotNull() & (c != F.lit(""))


def empty_to_null(c) -> Column:
    c = col(c)
    return F.when(non_empty(c), c)


def first_non_empty(*cols) -> Column:
    return F.coalesce(*[empty_to_null(c) for c in cols])


LEADING_INTEGER = r"^\s*([+-]?[0-9]+)"


def leading_integer(c) -> Column:
    """The leading integer of a text as a double: optional blanks and sign, then digits.

    `'3 seats'` gives 3, `'-4'` gives -4, `'2.9'` gives 2, `'two'` and `''` give null.
    A double keeps arbitrarily long digit runs comparable for clamping.
    """
    digits = F.regexp_extract(col(c), LEADING_INTEGER, 1)
    return F.when(digits != "", digits.try_cast("double"))


def leading_decimal(c) -> Column:
    """The leading decimal number of a text (`'12.50 usd'` gives 12.5), else null."""
    num = F.regexp_extract(col(c), r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+))", 1)
    return F.when(num != "", num.try_cast("decimal(38,10)"))


def clamped_count(c, default: int, low: int = 1, high: int = 20) -> Column:
    """Leading integer clamped to low..high; missing, unparsable or 0 gives `default`."""
    n = leading_integer(c)
    n = F.when(n.isNull() | (n == 0), F.lit(float(default))).otherwise(n)
    return F.greatest(F.lit(float(low)), F.least(F.lit(float(high)), n)).cast("int")


def ratio_half_up(num, den, scale: int = 1) -> Column:
    """num / den rounded half away from zero to `scale` decimals, exactly, null when den is 0.

    Integer arithmetic avoids binary-float surprises at the .x5 boundary.
    """
    num, den = col(num).cast("long"), col(den).cast("long")
    factor = 10 ** scale
    magnitude = (F.abs(num) * (2 * factor) + F.abs(den)) / (F.abs(den) * 2)
    rounded = F.floor(magnitude) * F.signum(num) * F.signum(den) / factor
    return F.when(den.isNull() | (den == 0) | num.isNull(), F.lit(None).cast("double")).otherwise(
        rounded.cast("double")
    )


def cut(c, n: int) -> Column:
    """The first n code points of a text."""
    return F.substring(col(c), 1, n)


def ascii_lower(c) -> Column:
    """Lower-case the ASCII letters A-Z only, leaving every other character as it is."""
    return F.translate(col(c), _UPPER, _LOWER)


def like_pattern_ascii_ci(value, q: str) -> Column:
    """LIKE `%q%`-style matching where q is a LIKE pattern with a literal backslash.

    Only ASCII letters fold case; `%` and `_` stay wildcards.
    """
    pattern = q.translate(str.maketrans(_UPPER, _LOWER)).replace("\\", "\\\\")
    return ascii_lower(value).like(f"%{pattern}%")


def dollars(cents) -> Column:
    """Cents as dollars with two decimals and no thousands separators: 2550 gives '25.50'."""
    c = col(cents).cast("long")
    whole = F.abs(c) / 100
    text = F.concat(
        F.floor(whole).cast("string"), F.lit("."), F.lpad((F.abs(c) % 100).cast("string"), 2, "0")
    )
    return F.when(c < 0, F.concat(F.lit("-"), text)).otherwise(text)


def json_true(c) -> Column:
    """True for JSON true or the texts 'true' / '1' as decoded into a field map."""
    return F.lower(F.trim(col(c))).isin("true", "1")


def split_words(c) -> Column:
    """Words of a text separated by runs of Unicode white space, empty words removed."""
    return F.filter(F.split(col(c), r"(?U)\s+"), lambda w: w != "")


def one_row(aggregated) -> Column:
    """The single row of a global aggregate as a struct-valued scalar subquery.

    Spark evaluates the subquery once and hands its value to every row, so no join (and no
    nested-loop join on a constant key) is needed to attach a per-run figure.
    """
    return aggregated.select(F.struct(*aggregated.columns)).scalar()
