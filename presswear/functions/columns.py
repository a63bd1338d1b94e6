"""Built-in column expressions; everything here stays inside whole-stage codegen."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_RE = r"^(\d{4}-\d{2}-\d{2})([ T].*)?$"
DAY_FIRST_RE = r"^(\d{1,2})/(\d{1,2})/(\d{4})\z"
WHITE_SPACE = " \t\n\x0b\f\r"
DIGITS_RE = r"^\d+$"
EXCEL_EPOCH = "1899-12-30"
# largest Excel serial that is still a valid date (9999-12-31)
EXCEL_MAX_SERIAL = 2958465

# source families in keep-first priority: per-machine file, extended history, inbox
SOURCE_KIND_ORDER = ("machine", "extended", "consolidated")

# urgency classes by days remaining, most pressing first
URGENCY_ORDER = ("OVERDUE", "URGENT", "ATTENTION", "OK", "UNDEFINED")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_id(c: str | Column) -> Column:
    """Machine id as typed -> trimmed of surrounding white space and upper-cased."""
    return F.upper(F.btrim(_col(c), F.lit(WHITE_SPACE)))


def iso_date(c: str | Column) -> Column:
    """``yyyy-MM-dd``, optionally followed by a time; anything else null."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_RE), F.substring(c, 1, 10).try_cast("date"))


def dayfirst_date(c: str | Column) -> Column:
    """``dd/MM/yyyy`` (one or two digit day and month); impossible dates give null."""
    c = _col(c)
    return F.when(c.rlike(DAY_FIRST_RE), F.regexp_replace(c, DAY_FIRST_RE, "$3-$2-$1").try_cast("date"))


def iso_or_dayfirst_date(c: str | Column) -> Column:
    """ISO first, then day-first; failure gives null."""
    return F.coalesce(iso_date(c), dayfirst_date(c))


def excel_serial_date(c: str | Column) -> Column:
    """Digits-only text as an Excel serial day number: 1899-12-30 plus that many days, 0 -> null."""
    c = _col(c)
    serial = F.when(c.rlike(DIGITS_RE) & (F.length(c) <= 7), c.try_cast("int"))
    return F.when((serial > 0) & (serial <= EXCEL_MAX_SERIAL),
                  F.date_add(F.lit(EXCEL_EPOCH).cast("date"), serial))


def excel_or_text_date(c: str | Column) -> Column:
    """Swap-date cells: Excel serial if digits only, else ISO, else day-first, else null."""
    c = _col(c)
    return F.when(c.rlike(DIGITS_RE), excel_serial_date(c)).otherwise(iso_or_dayfirst_date(c))


def kind_rank(c: str | Column = "source_kind") -> Column:
    """Keep-first rank of a booking's source family (1 = per-machine file)."""
    c = _col(c)
    expr = F.lit(len(SOURCE_KIND_ORDER) + 1)
    for rank, kind in reversed(list(enumerate(SOURCE_KIND_ORDER, start=1))):
        expr = F.when(c == kind, F.lit(rank)).otherwise(expr)
    return expr


def mass_kg(qty: str | Column = "qty_produced", rate: str | Column = "kg_per_100",
            per: float = 100.0) -> Column:
    """Rubber mass of a booking: pieces x kg per ``per`` pieces / ``per``."""
    return _col(qty) * _col(rate) / F.lit(per)


def day(date: str | dt.date | Column) -> Column:
    """A reporting date, given as text, a date or a column of dates."""
    return date if isinstance(date, Column) else F.lit(str(date)).cast("date")


def clamp(c: Column, lo: float, hi: float) -> Column:
    """Clamp a non-null value to [lo, hi]; null stays null (``least``/``greatest`` skip nulls)."""
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def safe_inverse_ratio(current: Column, reference: Column, floor: float = 1e-6) -> Column:
    """1 / max(current / reference, floor), or 1 when either side is null or reference <= 0."""
    ratio = F.greatest(current / reference, F.lit(floor))
    return (F.when(current.isNull() | reference.isNull() | (reference <= 0), F.lit(1.0))
            .otherwise(F.lit(1.0) / ratio))


def urgency(days: str | Column, urgent: int = 30, attention: int = 90) -> Column:
    """Urgency class from days remaining: null UNDEFINED, <0 OVERDUE, <30 URGENT, <90 ATTENTION, else OK."""
    d = _col(days)
    return (F.when(d.isNull(), F.lit("UNDEFINED"))
            .when(d < 0, F.lit("OVERDUE"))
            .when(d < urgent, F.lit("URGENT"))
            .when(d < attention, F.lit("ATTENTION"))
            .otherwise(F.lit("OK")))


def urgency_rank(c: str | Column = "urgency") -> Column:
    c = _col(c)
    expr = F.lit(len(URGENCY_ORDER) + 1)
    for rank, name in reversed(list(enumerate(URGENCY_ORDER, start=1))):
        expr = F.when(c == name, F.lit(rank)).otherwise(expr)
    return expr


def is_finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


# columns that break ties between bookings from the same file line, compared ascending, nulls last
TIE_BREAK_COLUMNS = ("order_id", "product", "qty_produced", "qty_scrapped", "qty_reworked", "unit_factor", "unit",
                     "compound", "kg_per_100")


def nulls_last(c: str | Column) -> Column:
    """Sort key placing nulls after every value (for struct orderings used by min_by / max_by)."""
    c = _col(c)
    return F.struct(c.isNull().alias("n"), c.alias("v"))


def booking_order(*, with_date: bool = False, extra: tuple[str, ...] = ()) -> Column:
    """Total order of bookings as a struct: [date,] source family, file, line, then every data column."""
    parts = []
    if with_date:
        parts.append(F.col("prod_date").alias("d"))
    parts += [kind_rank("source_kind").alias("k"), F.col("source_file").alias("f"), F.col("row_in_file").alias("r")]
    parts += [nulls_last(c).alias(f"x{i}") for i, c in enumerate(extra + TIE_BREAK_COLUMNS)]
    return F.struct(*parts)
