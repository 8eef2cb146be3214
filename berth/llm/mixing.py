"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a fixed random order, repeated for
a second pass.  A document's virtual finish time is the number of words its
source has sent up to and including it, divided by the source's target.  The
mix is the start of all queues merged by finish time, cut at the total budget.
Only DataFrame functions are used, and no running sum sees a whole source: a
source's order is cut into slices whose sums come from one aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from berth.operators.dimensions import broadcast_if_small
from berth.sources.store import ensure_checkpoint_dir

WEIGHTS = (5, 2, 1)
#: Words in the mix as a share of all words.
BUDGET = 1.5
#: Times a document may be taken.
PASSES = 2
#: Documents per slice of a source's order, about.
SLICE = 4_000
#: Ranges of finish time that are summed before the cut.
RANGES = 4096


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET, passes: int = PASSES) -> DataFrame:
    """(source, source_size, rows, target) from one row per source (source, source_size, rows).

    Sources take the weights in turn by code point order, null last.  Each
    gets its weight's share of the budget, but at most ``passes`` times its
    size; what a full source leaves over goes to the others by weight.  Full
    sources are those with the smallest room per weight, so the common level
    (words per weight) follows from running sums in that order.
    """
    turn = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").isNull(), F.col("source").cast("binary"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).cast("double")
    rated = sizes.withColumn("weight", weight).withColumn("room", F.col("source_size") * float(passes)).withColumn("full_at", F.col("room") / F.col("weight"))
    everyone = Window.partitionBy(F.lit(0))
    before = everyone.orderBy("full_at", F.col("source").isNull(), F.col("source").cast("binary")).rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everyone) * budget - F.coalesce(F.sum("room").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    levelled = rated.withColumn("level", level).withColumn("open", F.col("level") < F.col("full_at"))
    final = F.min(F.when(F.col("open"), F.struct("full_at", "level"))).over(everyone)["level"]
    return levelled.withColumn("target", F.least("room", F.coalesce(final * F.col("weight"), F.col("room")))).select("source", "source_size", "rows", "target")


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 17) -> DataFrame:
    """(doc_id, source, size, source_size, target, passes, taken) for every row.

    ``passes`` says how often the mix takes the document and ``taken`` how many
    words that makes.  Null texts and texts without words have size 0; null is
    a source of its own; an empty table gives an empty result.  The order
    within a source is a hash of the id, so reruns agree.  Rows equal in id,
    source and size are one item: they are taken or left together.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sized = docs.select(F.col(key).alias("doc_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size")).checkpoint()
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))).checkpoint()
    place = F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), F.lit(seed)), 1)
    part = F.floor(place / float(1 << 63) * F.ceil(F.col("rows") / SLICE))
    queued = (
        sized.withColumnRenamed("source", "own")
        .join(broadcast_if_small(sources), F.col("own").eqNullSafe(F.col("source")))
        .select("doc_id", "source", "size", "source_size", "target", place.alias("place"), part.alias("part"))
    )
    earlier = queued.groupBy("source", "part").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("s"),
        F.col("part").alias("p"),
        (F.sum("words").over(Window.partitionBy("source").orderBy("part")) - F.col("words")).alias("earlier"),
    )
    inside = F.sum("size").over(Window.partitionBy("source", "part").orderBy("place", "doc_id", "size"))
    sent = (
        queued.withColumn("inside", inside)
        .join(earlier, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
        .select("doc_id", "source", "size", "source_size", "target", (F.col("earlier") + F.col("inside")).alias("sent"))
        .checkpoint()
    )
    finish = [F.when(F.col("target") > 0, (F.col("sent") + i * F.col("source_size")) / F.col("target")) for i in range(PASSES)]
    items = sent.select("size", F.explode(F.array(*finish)).alias("finish"))
    cut = cut_time(items, sources.agg(F.sum("target")).first()[0] or 0.0)
    passes = sum((F.coalesce(time < cut, F.lit(False)).cast("int") for time in finish), F.lit(0))
    return sent.withColumn("passes", passes).withColumn("taken", F.col("passes") * F.col("size")).drop("sent")


def cut_time(items: DataFrame, budget: float) -> float:
    """Finish time of the first item that no longer fits the budget when items go by finish time.

    Words are summed per range of finish time first, so that only the range in
    which the budget runs out is put in order.
    """
    by_range = F.floor(F.least("finish", F.lit(2.0)) * RANGES)
    ranges = items.filter("finish IS NOT NULL").groupBy(by_range.alias("range")).agg(F.sum("size").alias("words"))
    running = ranges.withColumn("upto", F.sum("words").over(Window.partitionBy(F.lit(0)).orderBy("range")))
    last = running.filter(F.col("upto") > budget).orderBy("range").first()
    if last is None:
        return float("inf")
    edge = items.filter(by_range == last["range"]).groupBy("finish").agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.partitionBy(F.lit(0)).orderBy("finish")) + (last["upto"] - last["words"])
    return edge.withColumn("upto", upto).filter(F.col("upto") > budget).agg(F.min("finish")).first()[0]


def repeat_taken(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The rows of ``docs`` as the mix takes them: left out, once, or once per pass."""
    decided = mix(docs, key, text, source).filter("passes > 0").select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_size"), "passes"
    ).distinct()
    same = docs[key].eqNullSafe(F.col("_id")) & docs[source].eqNullSafe(F.col("_source")) & (word_count(docs[text]) == F.col("_size"))
    copies = F.explode(F.array_repeat(F.lit(0), F.col("passes").cast("int")))
    return docs.join(decided, same).select(*[docs[c] for c in docs.columns], copies.alias("_copy")).drop("_copy")
