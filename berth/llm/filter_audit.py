"""What text filters do to each other's work, in every order they can run in.

Each document's failures are one bit per filter.  Documents with the same
bits fare alike in every order, so they are counted first: at most 32 cells
per part of the corpus.  A recursive statement then extends every order of
filters by each filter not yet used, carries the bits already applied, and
tells at each level what the new filter does to every cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from berth.sources.store import ensure_checkpoint_dir

#: The filters by letter: too few words, too few different words, too many capitals, markup signs, copy of an earlier text.
FILTERS = "ABCDE"
MIN_WORDS = 50
#: Least share of different words, and greatest share of capitals, in percent.
MIN_DISTINCT, MAX_CAPITALS = 65, 5
SIGNS = r"[#$%&*|]"
BLANKS = r"[\x20\x09-\x0D]+"
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]

#: Recursion over at most 32 cells, so its size does not depend on the corpus.
ORDERS = """
WITH RECURSIVE filters (letter, bit) AS (
    SELECT substr({letters}, cast(id AS int) + 1, 1), shiftleft(1, cast(id AS int)) FROM range(length({letters}))
), steps (filter_order, step, applied, bit, mask) AS (
    SELECT '', 0, 0, 0, mask FROM {masks}
    UNION ALL
    SELECT concat(s.filter_order, f.letter), s.step + 1, s.applied | f.bit, f.bit, s.mask
    FROM steps s JOIN filters f ON (s.applied & f.bit) = 0
)
SELECT filter_order, step, bit, mask,
       mask & applied = 0 AS kept,
       mask & applied = bit AS removed,
       mask & bit <> 0 AND mask & applied <> bit AS redundant
FROM steps WHERE step > 0
"""


def text_failures(text: Column) -> Column:
    """Bits of the filters that look at one text: A is 1, B is 2, C is 4, D is 8."""
    words = F.array_remove(F.split(text, BLANKS), "")
    n = F.size(words)
    failed = [
        n < MIN_WORDS,
        F.size(F.array_distinct(words)) * 100 < n * MIN_DISTINCT,
        F.regexp_count(text, F.lit("[A-Z]")) * 100 > F.length(text) * MAX_CAPITALS,
        text.rlike(SIGNS),
    ]
    return sum((F.when(cond, 1 << i).otherwise(0) for i, cond in enumerate(failed)), F.lit(0))


def failures(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """(doc_id, part, mask) for every row of ``docs``; ``mask`` has a bit per failed filter.

    The fifth filter fails every text that a document with a smaller id has
    too.  Null ids come after all others, and rows that share the smallest id
    of their text are no copies of each other.  Null texts are empty texts.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    whole = F.coalesce(F.col(text), F.lit(""))
    marked = docs.select(
        F.col(doc_id).alias("doc_id"), F.coalesce(F.col(part), F.lit("")).alias("part"), text_failures(whole).alias("bits"), F.unhex(F.sha2(whole.cast("binary"), 256)).alias("digest")
    ).checkpoint()
    first = marked.groupBy("digest").agg(F.min("doc_id").alias("first"), F.lit(True).alias("is_first"))
    same = (marked["digest"] == first["digest"]) & marked["doc_id"].eqNullSafe(first["first"])
    copy = F.when(F.col("is_first"), 0).otherwise(1 << FILTERS.index("E"))
    return marked.join(first, same, "left").select("doc_id", "part", (F.col("bits") + copy).alias("mask"))


def audit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """What each filter does at its place in each order, per value of column ``part``.

    One row per part, order of the filters and step.  ``kept`` documents are
    left after the step, ``removed`` ones go at it, ``redundant`` ones fail its
    filter but went before, and ``unique_fails`` fail no other filter.
    ``good_lost`` and ``toxic_lost`` are removed documents that ``labels``
    (doc_id, quality, toxic) marks so; if it repeats an id, one mark is enough.
    ``shapley`` is what the filter removes, summed over all orders.  A null part
    and an empty one are the same; every row counts, repeated ones too; an
    empty table gives no rows.
    """
    marks = labels.groupBy(F.col("doc_id").alias("_labelled")).agg(F.max("quality").alias("good"), F.max("toxic").alias("toxic"))
    found = failures(docs, doc_id, text, part).join(marks, F.col("doc_id") == F.col("_labelled"), "left")
    cells = found.groupBy("part", "mask").agg(
        F.count("*").alias("docs"), F.count_if(F.col("good") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic")
    ).checkpoint()
    steps = docs.sparkSession.sql(ORDERS, letters=FILTERS, masks=cells.select("mask").distinct()).checkpoint()
    counted = {
        "kept": F.when(F.col("kept"), F.col("docs")),
        "removed": F.when(F.col("removed"), F.col("docs")),
        "redundant": F.when(F.col("redundant"), F.col("docs")),
        "unique_fails": F.when(F.col("mask") == F.col("bit"), F.col("docs")),
        "good_lost": F.when(F.col("removed"), F.col("good")),
        "toxic_lost": F.when(F.col("removed"), F.col("toxic")),
    }
    begun = cells.join(F.broadcast(steps), "mask").groupBy("part", F.col("filter_order").alias("begun"), "step", "bit").agg(
        *[F.coalesce(F.sum(value), F.lit(0)).alias(name) for name, value in counted.items()]
    )
    orders = steps.filter(F.col("step") == len(FILTERS)).select("filter_order").distinct()
    whole = begun.join(F.broadcast(orders), F.expr("substr(filter_order, 1, step) = begun"))
    everywhere = F.sum("removed").over(Window.partitionBy("part", "bit"))
    return whole.select("part", "filter_order", "step", *COUNTS, everywhere.alias("shapley"))
