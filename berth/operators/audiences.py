"""Who saw which pages, kept as one small sketch per day and page.

Theta sketches of the same size can be united, intersected and subtracted, so
any range of days and any two pages are compared without reading the log again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from berth.functions import url_page
from berth.functions.time import utc_date
from berth.operators.journeys import FUNNEL_PAGES

#: Binary logarithm of the hashes a sketch keeps: 256 kB at most, and a standard error of 0.55 % of the browsers compared.
SKETCH_SIZE = 15


def daily_audiences(requests: DataFrame, pages: list[str] | None = None) -> DataFrame:
    """(day, page, browsers): a sketch of the distinct browsers that loaded each page each UTC day."""
    loads = requests.select(utc_date(F.col("ts")).alias("day"), url_page(F.col("url")).alias("page"), "client_id")
    return loads.filter(F.col("page").isin(*(pages or FUNNEL_PAGES))).groupBy("day", "page").agg(F.theta_sketch_agg("client_id", SKETCH_SIZE).alias("browsers"))


def audience_overlaps(audiences: DataFrame, period: Column, pages: list[str] | None = None) -> DataFrame:
    """(period, page, other_page, both, only_page) for all ordered pairs of pages.

    ``period`` groups days, such as their month; filter ``audiences`` by day
    for a single range.  Pages nobody loaded in a period count as empty.
    """
    names = pages or FUNNEL_PAGES
    sketch = {page: F.theta_union_agg(F.when(F.col("page") == page, F.col("browsers")), SKETCH_SIZE) for page in names}
    united = audiences.groupBy(period.alias("period")).agg(*[sketch[page].alias(f"_{i}") for i, page in enumerate(names)])
    pairs = [
        F.struct(
            F.lit(page).alias("page"), F.lit(other).alias("other_page"),
            F.theta_sketch_estimate(F.theta_intersection(f"_{i}", f"_{j}")).cast("double").alias("both"),
            F.theta_sketch_estimate(F.theta_difference(f"_{i}", f"_{j}")).cast("double").alias("only_page"),
        )
        for i, page in enumerate(names) for j, other in enumerate(names) if i != j
    ]
    return united.select("period", F.inline(F.array(*pairs)))
