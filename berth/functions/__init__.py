"""Column expressions shared by the jobs.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from berth.functions.text import email_ok, utf16_length, decode_spaces, decode_first_two_spaces, is_blank_or_null
from berth.functions.urls import url_page, url_query, url_tokens, url_well_formed
from berth.functions.parse import parse_site_date, parse_price

__all__ = [
    "email_ok", "utf16_length", "decode_spaces", "decode_first_two_spaces", "is_blank_or_null",
    "url_page", "url_query", "url_tokens", "url_well_formed",
    "parse_site_date", "parse_price",
    
]
