"""Text clean-up shared by catalog, feed and dealer jobs, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Legal suffixes removed from manufacturer names, tried in this order after a
# trailing "INTL" has been dropped; one suffix is removed at most.
LEGAL_SUFFIXES = ["PVT LTD", "PVT. LTD.", "PRIVATE LIMITED", "LTD", "INDUSTRIES", "UDYOG"]

# Size units: volume units are reported as ML, weights as G; litres and
# kilograms are multiplied by 1000.
SIZE_UNITS = {"ML": ("ML", 1.0), "L": ("ML", 1000.0), "LTR": ("ML", 1000.0), "G": ("G", 1.0), "KG": ("G", 1000.0)}

SIZE_PATTERN = r"(\d+(?:\.\d+)?)\s*(ML|LTR|KG|L|G)\b"


def clean_text(c: Column) -> Column:
    """Trim, upper-case and collapse inner white space to one space."""
    return F.upper(F.trim(F.regexp_replace(c, r"\s+", " ")))


def key_text(c: Column) -> Column:
    """Upper-case with each run of non-alphanumerics as one space, trimmed: a grouping key."""
    return F.trim(F.regexp_replace(F.upper(c), "[^A-Z0-9]+", " "))


def strip_company(c: Column) -> Column:
    """Company name without a trailing ``INTL`` and then one trailing legal suffix."""
    name = clean_text(c)
    name = F.trim(F.regexp_replace(name, r"(^|\s)INTL$", ""))
    out = name
    for suffix in reversed(LEGAL_SUFFIXES):
        pat = r"(^|\s)" + suffix.replace(".", r"\.") + "$"
        out = F.when(name.rlike(pat), F.trim(F.regexp_replace(name, pat, ""))).otherwise(out)
    return out


def _size_of(match_number: Column, match_unit: Column) -> tuple[Column, Column]:
    num = F.expr("try_cast(null as double)")
    unit = F.lit(None).cast("string")
    value = match_number.try_cast("double") if hasattr(match_number, "try_cast") else match_number.cast("double")
    for u, (base, factor) in SIZE_UNITS.items():
        num = F.when(match_unit == u, value * F.lit(factor)).otherwise(num)
        unit = F.when(match_unit == u, F.lit(base)).otherwise(unit)
    return num, unit


def first_size(c: Column) -> tuple[Column, Column]:
    """The first ``<number><unit>`` in a text as (size in ML or G, unit); nulls if none."""
    up = F.upper(F.coalesce(c, F.lit("")))
    number = F.regexp_extract(up, SIZE_PATTERN, 1)
    unit = F.regexp_extract(up, SIZE_PATTERN, 2)
    size, base = _size_of(number, unit)
    return F.when(number != "", size), F.when(number != "", base)


def last_size(c: Column) -> tuple[Column, Column]:
    """The last ``<number><unit>`` in a text, read the same way as :func:`first_size`."""
    up = F.upper(F.coalesce(c, F.lit("")))
    found = F.regexp_extract_all(up, F.lit(SIZE_PATTERN), F.lit(0))
    last = F.element_at(found, -1)
    number = F.regexp_extract(F.coalesce(last, F.lit("")), SIZE_PATTERN, 1)
    unit = F.regexp_extract(F.coalesce(last, F.lit("")), SIZE_PATTERN, 2)
    size, base = _size_of(number, unit)
    has = F.size(found) > 0
    return F.when(has, size), F.when(has, base)


def full_text(df: DataFrame) -> Column:
    """Description, code, category, company and brand joined by single spaces, nulls as ''."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ["itemdesc", "itemcode", "category", "company", "brand"]]
    return F.concat_ws(" ", *parts)


def usable_text(c: Column) -> Column:
    """A text that holds at least one letter or digit the encoder can see."""
    return c.isNotNull() & c.rlike("[A-Za-z0-9]")


def blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")
