"""Selections carried in page URLs as positional tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berth.functions import decode_spaces, parse_price, parse_site_date, url_page, url_query, url_tokens

SELECTION_PAGES = ["dates.html", "room.html", "passenger.html"]


def decode_selections(requests: DataFrame) -> DataFrame:
    """Typed destination, dates, room and price of each dates, room and passenger page load.

    On the dates page the whole query is the destination; otherwise the
    tokens are destination, start, end, room and price in that order, a
    missing token is NULL and extra tokens are ignored.
    """
    page = url_page(F.col("url"))
    r = requests.select("seq", "client_id", "ts", page.alias("page"), url_query(F.col("url")).alias("_q")).filter(
        F.col("page").isin(*SELECTION_PAGES))
    tokens = url_tokens(F.col("_q"))
    on_dates = F.col("page") == "dates.html"

    def tok(i: int):
        return F.when(~on_dates, F.get(tokens, i))

    return r.select(
        "seq", "client_id", "ts", "page",
        F.when(on_dates, F.col("_q")).otherwise(F.get(tokens, 0)).alias("destination"),
        parse_site_date(tok(1)).alias("start_date"),
        parse_site_date(tok(2)).alias("end_date"),
        decode_spaces(tok(3)).alias("room_type"),
        parse_price(tok(4)).alias("room_price"),
        ((F.col("page") == "passenger.html") & F.coalesce(F.size(tokens) >= 5, F.lit(False))).alias("complete"),
    )
