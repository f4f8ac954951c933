"""Display formats as Spark column expressions (evaluated in the JVM, no Python per row).

Indian digit grouping puts a comma after the last three digits of the integer
part and then after every two (``69,96,132``).  Rounding is half away from
zero, as Spark's decimal ``round`` does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RUPEE = "₹"
DASH = "—"
# Integer digits that need a comma after them in Indian grouping.
INDIAN_GROUPING = r"(\d)(?=(\d\d)*\d{3}$)"


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def indian_digits(digits: Column) -> Column:
    """Group a string of integer digits Indian style."""
    return F.regexp_replace(digits, INDIAN_GROUPING, "$1,")


def _sign(x: Column) -> Column:
    return F.when(x < 0, F.lit("-")).otherwise(F.lit(""))


def grouped_fixed(x: str | Column, decimals: int) -> Column:
    """Value rounded to exactly ``decimals`` places, integer part grouped Indian style."""
    v = F.round(_c(x).cast("decimal(38,10)"), decimals)
    a = F.abs(v).cast(f"decimal(38,{decimals})").cast("string")
    whole = F.get(F.split(a, r"\."), 0)
    frac = F.get(F.split(a, r"\."), 1)
    body = indian_digits(whole) if decimals == 0 else F.concat(indian_digits(whole), F.lit("."), frac)
    return F.concat(_sign(v), body)


def grouped_upto(x: str | Column, decimals: int) -> Column:
    """Value rounded to at most ``decimals`` places (trailing zeros dropped), grouped Indian style."""
    v = F.round(_c(x).cast("decimal(38,10)"), decimals)
    a = F.abs(v).cast(f"decimal(38,{decimals})").cast("string")
    whole = F.get(F.split(a, r"\."), 0)
    frac = F.regexp_replace(F.coalesce(F.get(F.split(a, r"\."), 1), F.lit("")), "0+$", "")
    body = F.when(frac == "", indian_digits(whole)).otherwise(F.concat(indian_digits(whole), F.lit("."), frac))
    return F.concat(_sign(v), body)


def plain_number(x: str | Column) -> Column:
    """A number as plain text: no grouping, no trailing zeros after the point."""
    s = _c(x).cast("decimal(38,10)").cast("string")
    return F.regexp_replace(F.regexp_replace(s, r"(\.\d*?)0+$", "$1"), r"\.$", "")


def rupees(x: str | Column) -> Column:
    """'₹' and the whole-rupee value grouped Indian style (₹69,96,132; ₹-1,200); null is '—'."""
    v = _c(x)
    return F.when(v.isNull(), F.lit(DASH)).otherwise(F.concat(F.lit(RUPEE), grouped_fixed(v, 0)))


def _scaled(v: Column, unit: int) -> Column:
    return v.cast("decimal(38,10)") / F.lit(unit)


def rupees_short(x: str | Column) -> Column:
    """Crore (>= 1e7) or lakh (>= 1e5) with up to 2 decimals ('₹1.24 Cr', '₹69.96 L'), else rupees."""
    v = _c(x)
    a = F.abs(v)
    return (F.when(v.isNull(), F.lit(DASH))
            .when(a >= 10_000_000, F.concat(F.lit(RUPEE), grouped_upto(_scaled(v, 10_000_000), 2), F.lit(" Cr")))
            .when(a >= 100_000, F.concat(F.lit(RUPEE), grouped_upto(_scaled(v, 100_000), 2), F.lit(" L")))
            .otherwise(rupees(v)))


def compact(x: str | Column) -> Column:
    """Axis labels without '₹': '1.2Cr', '70L', '5K', else the plain number; null counts as 0."""
    v = F.coalesce(_c(x).cast("decimal(38,10)"), F.lit(0).cast("decimal(38,10)"))
    a = F.abs(v)
    return (F.when(a >= 10_000_000, F.concat(grouped_upto(_scaled(v, 10_000_000), 1), F.lit("Cr")))
            .when(a >= 100_000, F.concat(grouped_upto(_scaled(v, 100_000), 1), F.lit("L")))
            .when(a >= 1_000, F.concat(grouped_upto(_scaled(v, 1_000), 0), F.lit("K")))
            .otherwise(plain_number(v)))


def number(x: str | Column, decimals: int = 2) -> Column:
    """Fixed decimals with Indian grouping (1,63,080.00); null is '—'."""
    v = _c(x)
    return F.when(v.isNull(), F.lit(DASH)).otherwise(grouped_fixed(v, decimals))


def tonnes(x: str | Column) -> Column:
    """Quantity with 2 to 3 decimals and ' MT' (19.20 MT, 19.205 MT); null is '—'."""
    v = _c(x)
    three = grouped_fixed(v, 3)
    two_or_three = F.regexp_replace(three, r"(\.\d\d)0$", "$1")
    return F.when(v.isNull(), F.lit(DASH)).otherwise(F.concat(two_or_three, F.lit(" MT")))


def day_month_year(d: str | Column) -> Column:
    """dd-MM-yyyy; null is '—'."""
    return F.coalesce(F.date_format(_c(d), "dd-MM-yyyy"), F.lit(DASH))


def long_date(d: str | Column) -> Column:
    """dd MMM yyyy with English month abbreviations; null is '—'."""
    return F.coalesce(F.date_format(_c(d), "dd MMM yyyy"), F.lit(DASH))


def short_date(d: str | Column) -> Column:
    """dd-MMM; null is '—'."""
    return F.coalesce(F.date_format(_c(d), "dd-MMM"), F.lit(DASH))


def invoice_label(invoice: str | Column, sale_id: str | Column) -> Column:
    """The invoice number, or '#<sale id>' when there is none."""
    return F.coalesce(_c(invoice), F.concat(F.lit("#"), _c(sale_id).cast("string")))


def bill_label(booking_id: str | Column) -> Column:
    """'#<booking id>', or 'General' for a payment not tied to a bill."""
    b = _c(booking_id)
    return F.when(b.isNull(), F.lit("General")).otherwise(F.concat(F.lit("#"), b.cast("string")))


def stripped(text: str | Column) -> Column:
    """``text`` without white space of any kind at its ends, non-breaking spaces and byte order marks included."""
    return F.regexp_replace(text, r"^[\s\p{Z}\uFEFF]+|[\s\p{Z}\uFEFF]+$", "")
