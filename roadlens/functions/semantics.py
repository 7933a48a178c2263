"""Column expressions shared by the analytics.

The rules here fix the numeric semantics every operator relies on:

* rounding is half-to-even on the binary value (``rint(x * 10^d) / 10^d``), the
  behaviour of numpy/pandas rounding;
* a share or rate with a zero denominator is NULL (``try_divide``), never an error
  or infinity;
* quantiles interpolate linearly between order statistics (``percentile``);
* subtotal rows are recognised by a case-insensitive 'total' in their label.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Labels of the eight three-hour slots, slot_no 0..7.
SLOT_LABELS = [f"{3 * s:02d}:00-{3 * s + 3:02d}:00" for s in range(8)]
# Day slots (06:00-18:00) by slot_no; the rest are night.
DAY_SLOTS = [2, 3, 4, 5]
NIGHT_SLOTS = [0, 1, 6, 7]
# English month names, month_num 1..12.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]
# Weekday names, Monday = 0.
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def round_half_even(c: Column, digits: int = 2) -> Column:
    """Round half-to-even on the binary double, like numpy's ``around``."""
    scale = float(10 ** digits)
    return F.rint(c.cast("double") * F.lit(scale)) / F.lit(scale)


def mean_of_rounded(c: Column, digits: int = 2) -> Column:
    """Aggregate: mean of values already rounded to ``digits``, rounded half-even, exactly.

    The values are taken as integers of 10^-digits units and the mean is rounded
    with integer arithmetic, so a mean that lies exactly half-way (39.035) rounds the
    same on every engine regardless of summation order.  NULLs are skipped; NULL
    when there are no values.
    """
    scale = 10 ** digits
    units = F.rint(c.cast("double") * F.lit(float(scale))).cast("bigint")
    s = F.sum(units)
    n = F.count(units)
    r = F.pmod(s, n)
    q = ((s - r) / n).cast("bigint")
    rounded = (F.when(r * 2 > n, q + 1)
               .when(r * 2 == n, q + F.pmod(q, F.lit(2)))
               .otherwise(q))
    return F.when(n > 0, rounded / F.lit(float(scale)))


def safe_div(num: Column, den: Column) -> Column:
    """num / den as double, NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def pct(num: Column, den: Column, digits: int | None = 2) -> Column:
    """num / den * 100, rounded half-even (NULL when den is 0)."""
    value = safe_div(num, den) * F.lit(100.0)
    return value if digits is None else round_half_even(value, digits)


def is_subtotal(label: Column) -> Column:
    """True for published subtotal rows: the label contains 'total' in any case."""
    return F.coalesce(F.lower(label).contains("total"), F.lit(False))


def slot_label(slot_no: Column) -> Column:
    return F.element_at(F.array(*[F.lit(s) for s in SLOT_LABELS]), slot_no + 1)


def month_name(month_num: Column) -> Column:
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), month_num.cast("int"))


def row_sum(cols: list[Column]) -> Column:
    """Horizontal sum treating NULL as 0."""
    return reduce(add, [F.coalesce(c, F.lit(0)) for c in cols])


def over_all(aggregate: Column) -> Column:
    """An aggregate over the whole frame, repeated on every row.

    For frames already reduced to one row per location, slot or month: the frame
    is computed once and the window sorts a handful of rows in one task.  Frames of
    raw rows use ``with_scalars`` instead.
    """
    return aggregate.over(Window.partitionBy())


def with_totals(df: DataFrame, **aggregates: Column) -> DataFrame:
    """``df`` with whole-frame aggregates as extra columns (see ``over_all``)."""
    return df.select("*", *[over_all(agg).alias(name) for name, agg in aggregates.items()])


def strip(text: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.btrim(text, F.lit(" \t\n\x0b\f\r"))


def parse_day(text: Column) -> Column:
    """The date that ``text`` writes as yyyy-MM-dd, dd/MM/yyyy or dd-Mon-yyyy; null for anything else.

    Outer blanks and the case of the English month don't matter.
    """
    text = strip(text)
    months = F.create_map(*[F.lit(x) for i, name in enumerate(MONTH_NAMES, 1) for x in (name[:3].lower(), f"{i:02d}")])
    named = F.element_at(months, F.lower(F.regexp_extract(text, "^[0-9]{2}-([A-Za-z]{3})-[0-9]{4}$", 1)))
    iso = (F.when(text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), text)
           .when(text.rlike("^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.regexp_replace(text, "^(..)/(..)/(....)$", "$3-$2-$1"))
           .otherwise(F.concat(F.substring(text, -4, 4), F.lit("-"), named, F.lit("-"), F.substring(text, 1, 2))))
    return iso.try_cast("date")


def with_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    The one-row side is broadcast, so ``df`` keeps its partitioning and no window
    over the whole table (a single-partition sort) is needed.
    """
    return df.crossJoin(F.broadcast(scalars))


def quartile_struct(c: Column, probs=(0.25, 0.5, 0.75)) -> Column:
    """Exact linear-interpolated quantiles of ``c`` as an array (nulls skipped)."""
    return F.percentile(c.cast("double"), F.array(*[F.lit(p) for p in probs]))


def sorted_names(pairs: Column, name_field: str = "name") -> Column:
    """Names of an array of structs, after sorting the structs by their leading fields."""
    return F.transform(F.array_sort(pairs), lambda s: s[name_field])
