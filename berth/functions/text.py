"""Text rules of the site's forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The e-mail rule browsers apply to <input type="email"> (HTML living standard):
# a local part of letters, digits and .!#$%&'*+/=?^_`{|}~- , one '@', and a
# domain of dot-separated labels of letters, digits and inner hyphens.
EMAIL_PATTERN = (
    r"^[a-zA-Z0-9.!#$%&'*+/=?^_`{|}~-]+@[a-zA-Z0-9](?:[a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?"
    r"(?:\.[a-zA-Z0-9](?:[a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?)*\z"
)


def email_ok(col: Column) -> Column:
    """True when the text is a well-formed e-mail address; NULL for NULL."""
    return col.rlike(EMAIL_PATTERN)


def utf16_length(col: Column) -> Column:
    """Length in UTF-16 code units, as a browser's ``.length`` and ``maxlength`` count."""
    return F.floor(F.octet_length(F.encode(col, "UTF-16BE")) / 2).cast("int")


def decode_spaces(col: Column) -> Column:
    """Replace every '%20' with a space; '+' is left as is."""
    return F.replace(col, F.lit("%20"), F.lit(" "))


def decode_first_two_spaces(col: Column) -> Column:
    """Replace only the first two '%20' with a space, as the cart page does."""
    return F.array_join(F.split(col, "%20", 3), " ")


def is_blank_or_null(col: Column) -> Column:
    """True for NULL or ''; spaces count as filled."""
    return col.isNull() | (col == "")


# White space in the Unicode sense (tabs, line breaks, no-break and ideographic spaces, ...).
_WS = r"(?U)\s"


def strip_ws(col: Column) -> Column:
    """Remove white space at both ends."""
    return F.regexp_replace(col, rf"^{_WS}+|{_WS}+\z", "")


def squeeze_ws(col: Column) -> Column:
    """Trim, and make every run of white space a single space."""
    return strip_ws(F.regexp_replace(col, rf"{_WS}+", " "))


def is_white_only(col: Column) -> Column:
    """True for '' or text of white space only."""
    return col.rlike(rf"^{_WS}*\z")
