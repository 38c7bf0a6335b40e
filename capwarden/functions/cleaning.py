"""Cleaning rules as Spark ``Column`` functions.

Each function takes and returns a ``Column`` so the rules compose inside one
projection and stay inside whole-stage code generation; none of them calls
Python per row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, functions as F, types as T

# Fill values for missing attributes and missing reject reasons.
NO_REPORT = "NO REPORTA"
UNCATEGORIZED = "Error no categorizado"

# Prefix the capacity source puts in front of its cutoff dates.
CUTOFF_PREFIX = "Fecha corte REPS: "

# Freshness labels, from oldest to newest, and their day thresholds.
LABEL_OUTDATED = "Información Desactualizada"
LABEL_NEEDS_UPDATE = "Requiere Actualización"
LABEL_CURRENT = "Información Vigente"
OUTDATED_DAYS = 365
STALE_DAYS = 180

# A decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

INT_MIN = -2147483648
INT_MAX = 2147483647

# Layouts of cutoff texts, by digits and separators, once the prefix is gone.
ISO_LAYOUT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([T ].*)?$"
SLASH_LAYOUT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
MONTH_NAME_LAYOUT = r"^[A-Za-z]{3} [0-9]{1,2} [0-9]{4} [0-9]{1,2}:[0-9]{2}[AaPp][Mm]$"

# Date patterns tried after ISO, in order: month first, day first, month name.
DATE_PATTERNS = ("M/d/yyyy", "d/M/yyyy", "MMM d yyyy h:mma")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer(c) -> Column:
    """Removes outer white space of any kind (spaces, tabs, no-break spaces); null stays null."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def normalize_text(c) -> Column:
    """Upper-cases and strips outer white space; keeps accents and inner spaces."""
    return strip_outer(F.upper(_col(c)))


def _fold_text(v):
    if v is None:
        return None
    return "".join(ch for ch in unicodedata.normalize("NFD", v) if not unicodedata.combining(ch))


@F.pandas_udf(T.StringType())
def _fold_udf(values: pd.Series) -> pd.Series:
    return values.map(_fold_text)


def fold_accents(c) -> Column:
    """Decomposes letters (NFD) and drops the combining marks: 'Pediátrica' -> 'Pediatrica'.

    Spark has no Unicode normalisation function, so this is an Arrow-batched
    pandas UDF; apply it to distinct values after an aggregation, not to raw rows.
    """
    return _fold_udf(_col(c))


def padded_code(c) -> Column:
    """A municipality code with zeros in front up to five characters; longer codes stay whole."""
    return F.when(F.length(_col(c)) < 5, F.lpad(_col(c), 5, "0")).otherwise(_col(c))


def parent_code(c) -> Column:
    """Department code of a municipality code: zero-pad to five, keep the first two characters."""
    return F.substring(padded_code(c), 1, 2)


def fill_default(c, value: str = NO_REPORT) -> Column:
    """Replaces null, but not the empty string, with a fixed label."""
    return F.coalesce(_col(c), F.lit(value))


def lenient_int(c) -> Column:
    """Units text to a 32-bit integer.

    Outer white space is removed; a decimal number is truncated toward zero;
    junk, null and values outside the 32-bit range give 0.
    """
    t = strip_outer(c)
    d = t.try_cast("double")
    ok = t.rlike(DECIMAL_PATTERN) & (d > F.lit(INT_MIN - 1.0)) & (d < F.lit(INT_MAX + 1.0))
    return F.when(ok, d.cast("int")).otherwise(F.lit(0))


def units_outcome(c) -> Column:
    """Class of a units text: null, digits, out_of_range, negative, fractional or junk."""
    t = strip_outer(c)
    d = t.try_cast("double")
    number = t.rlike(DECIMAL_PATTERN)
    return (F.when(t.isNull(), F.lit("null"))
            .when(t.rlike(r"^[0-9]+$"), F.lit("digits"))
            .when(number & ((d <= F.lit(INT_MIN - 1.0)) | (d >= F.lit(INT_MAX + 1.0))), F.lit("out_of_range"))
            .when(number & (d < 0), F.lit("negative"))
            .when(number, F.lit("fractional"))
            .otherwise(F.lit("junk")))


def units_out_of_range(c) -> Column:
    """True when a units text is a decimal number whose truncated value lies outside 32 bits."""
    t = strip_outer(c)
    d = t.try_cast("double")
    return t.rlike(DECIMAL_PATTERN) & ((d <= F.lit(INT_MIN - 1.0)) | (d >= F.lit(INT_MAX + 1.0)))


def clean_cutoff_text(c, prefix: str = CUTOFF_PREFIX) -> Column:
    """Removes the source prefix, collapses runs of white space and trims."""
    s = F.replace(_col(c), F.lit(prefix), F.lit(""))
    return F.trim(F.regexp_replace(s, r"(?U)\s+", " "))


def _parsers(s: Column):
    iso = F.when(s.rlike(ISO_LAYOUT), s.try_cast("date"))
    slash = s.rlike(SLASH_LAYOUT)
    mdy = F.when(slash, F.try_to_date(s, DATE_PATTERNS[0]))
    dmy = F.when(slash, F.try_to_date(s, DATE_PATTERNS[1]))
    month = F.when(s.rlike(MONTH_NAME_LAYOUT), F.try_to_date(s, DATE_PATTERNS[2]))
    return (("iso", iso), ("m_d_y", mdy), ("d_m_y", dmy), ("month_name", month))


def lenient_date(c, prefix: str = CUTOFF_PREFIX) -> Column:
    """Cutoff text to a date: ISO (time ignored), M/d/yyyy, d/M/yyyy, then 'MMM d yyyy h:mma'.

    The first layout that names a real day wins; anything else gives null.
    """
    s = clean_cutoff_text(c, prefix)
    return F.coalesce(*[p for _, p in _parsers(s)])


def date_form(c, prefix: str = CUTOFF_PREFIX) -> Column:
    """Which layout parses a cutoff text: iso, m_d_y, d_m_y, month_name, invalid, null or unparsed."""
    s = clean_cutoff_text(c, prefix)
    expr = None
    for name, parsed in _parsers(s):
        expr = (F.when(parsed.isNotNull(), F.lit(name)) if expr is None
                else expr.when(parsed.isNotNull(), F.lit(name)))
    fits = s.rlike(ISO_LAYOUT) | s.rlike(SLASH_LAYOUT) | s.rlike(MONTH_NAME_LAYOUT)
    return (F.when(_col(c).isNull(), F.lit("null"))
            .otherwise(expr.when(fits, F.lit("invalid")).otherwise(F.lit("unparsed"))))


def zoneless_time(at) -> Column:
    """A ``datetime``, or its text, as a time without zone: the same clock reading whatever zone the session has."""
    return F.lit(str(at)).cast("timestamp_ntz")


def age_days(d, as_of) -> Column:
    """Calendar days from a date to ``as_of``."""
    return F.datediff(F.lit(as_of).cast("date") if not isinstance(as_of, Column) else as_of, _col(d))


def freshness_bucket(age, outdated_after: int = OUTDATED_DAYS, stale_after: int = STALE_DAYS) -> Column:
    """Freshness label from an age in days; null and negative ages count as current."""
    a = _col(age)
    return (F.when(a > outdated_after, F.lit(LABEL_OUTDATED))
            .when(a > stale_after, F.lit(LABEL_NEEDS_UPDATE))
            .otherwise(F.lit(LABEL_CURRENT)))


def reject_reasons(rules, sep: str = " | ", fallback: str = "OTRO_ERROR") -> Column:
    """Joins the labels of every rule that holds, in order; ``fallback`` when none does.

    ``rules`` is a sequence of ``(condition Column, label)`` pairs.
    """
    parts = [F.when(cond, F.lit(label)) for cond, label in rules]
    return F.coalesce(F.nullif(F.concat_ws(sep, *parts), F.lit("")), F.lit(fallback))


def row_to_json(fields) -> Column:
    """JSON object of named columns in the given order, nulls written as null, dates as yyyy-MM-dd."""
    return F.to_json(F.struct(*[_col(v).alias(k) for k, v in fields]),
                     {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"})
