"""Typed values from the text the site stores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SITE_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
PRICE_PATTERN = r"^\$([0-9]+(\.[0-9]{1,2})?)\z"


def parse_site_date(col: Column) -> Column:
    """Date from M/d/yyyy text (one or two digit month and day); NULL if invalid."""
    return F.when(col.rlike(SITE_DATE_PATTERN), F.try_to_date(col, "M/d/yyyy"))


def parse_price(col: Column) -> Column:
    """Price from '$' + digits with an optional '.' and one or two digits, as decimal(10,2).

    Anything else, and amounts too large for decimal(10,2), give NULL.
    """
    digits = F.regexp_extract(col, PRICE_PATTERN, 1)
    return F.when(col.rlike(PRICE_PATTERN), digits.try_cast("decimal(10,2)"))
