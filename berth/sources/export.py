"""Reading a full database export: one JSON object on one line, too large for any single task.

Spark cuts the line at every '}' and deals byte ranges of the file to tasks.
Whether a '}' closes an object depends on all quotes and brackets before it,
so these are counted in running totals, block by block: a total per block,
the sum of all earlier blocks, and then the order inside each block.  A record
is what lies between two places where the depth is back at that of the
collections, wherever the file was cut in between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from berth.operators.dimensions import broadcast_if_small
from berth.sources.store import ensure_checkpoint_dir

#: Depth at which the children of a collection stand: inside the export and the collection.
CHILD_DEPTH = 2


def _bracket_depth(text: Column) -> Column:
    """Opening minus closing brackets of a text without escapes that starts outside any string."""
    outside = F.regexp_replace(text, r'"[^"]*("|\z)', "")
    return F.regexp_count(outside, F.lit(r"[\[{]")) - F.regexp_count(outside, F.lit(r"[\]}]"))


def read_pieces(spark: SparkSession, path: str) -> DataFrame:
    """The file's text up to each '}', in blocks: (file, block, nth, value) and what quotes and brackets it holds.

    ``inner`` is the change of depth if the piece starts inside a string.
    """
    plain = F.regexp_replace("value", r"(?s)\\.", "")
    return spark.read.option("lineSep", "}").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("nth"),
        "value",
        (F.regexp_count(plain, F.lit('"')) % 2).alias("odd"),
        _bracket_depth(plain).alias("outer"),
        _bracket_depth(F.concat(F.lit('"'), plain)).alias("inner"),
    )


def with_running_total(pieces: DataFrame, value: Column, name: str) -> DataFrame:
    """Add the sum of ``value`` over all earlier pieces of the file; no task sees more than a block."""
    earlier_pieces = Window.partitionBy("file", "block").orderBy("nth").rowsBetween(Window.unboundedPreceding, -1)
    earlier_blocks = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = pieces.groupBy("file", "block").agg(F.sum(value).alias("_sum"))
    before = blocks.select("file", "block", F.coalesce(F.sum("_sum").over(earlier_blocks), F.lit(0)).alias("_before"))
    inside = F.coalesce(F.sum(value).over(earlier_pieces), F.lit(0))
    return pieces.withColumn("_inside", inside).join(before, ["file", "block"]).withColumn(name, F.col("_inside") + F.col("_before")).drop("_inside", "_before")


def read_records(pieces: DataFrame) -> DataFrame:
    """(file, record, text, depth, end): the export cut between children; depth before the text and after it."""
    quoted = with_running_total(pieces, F.col("odd"), "quotes")
    closes = ((F.col("quotes") + F.col("odd")) % 2 == 0).cast("int")
    change = F.when(F.col("quotes") % 2 == 1, F.col("inner")).otherwise(F.col("outer")) - closes
    deep = with_running_total(quoted.select("file", "block", "nth", "value", change.alias("change"), closes.alias("closes")), F.col("change"), "depth")
    end = F.col("depth") + F.col("change")
    numbered = with_running_total(deep.withColumn("end", end).withColumn("last", ((F.col("closes") == 1) & (end <= CHILD_DEPTH)).cast("int")), F.col("last"), "record")
    place = F.struct("block", "nth")
    parts = F.array_sort(F.collect_list(F.struct("block", "nth", "value")))
    return numbered.groupBy("file", "record").agg(
        F.concat(F.array_join(parts["value"], "}"), F.lit("}")).alias("text"),
        F.min_by("depth", place).alias("depth"),
        F.max_by("end", place).alias("end"),
    )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """(collection, key, node) for every child of every collection in the export; ``node`` is a variant.

    Each record is made a small JSON object of its own by opening the level it
    starts in and closing what it leaves open.  White space, line breaks and
    several files are fine; a record that is no JSON gives no rows.
    """
    ensure_checkpoint_dir(spark)
    records = read_records(read_pieces(spark, path).checkpoint())
    started = F.col("depth") > 0
    text = F.concat(F.when(started, "{").otherwise(""), F.regexp_replace("text", r"^\s*,", ""),
                    F.repeat(F.lit("}"), (F.col("end") - F.col("depth") + started.cast("int")).cast("int")))
    parsed = records.select("file", "record", "depth", F.from_json(text, "map<string,variant>").alias("members")).checkpoint()
    heads = parsed.filter(F.col("depth") < CHILD_DEPTH).withColumn("collection", F.try_element_at(F.map_keys("members"), F.lit(-1))).filter("collection IS NOT NULL")
    following = F.lead("record").over(Window.partitionBy("file").orderBy("record"))
    ranges = heads.select(F.col("file").alias("_file"), "collection", F.col("record").alias("_from"), following.alias("_to"))
    inside = (F.col("file") == F.col("_file")) & (F.col("record") > F.col("_from")) & (F.col("_to").isNull() | (F.col("record") < F.col("_to")))
    later = parsed.filter(F.col("depth") == CHILD_DEPTH).join(broadcast_if_small(ranges), inside).select("collection", F.explode("members").alias("key", "node"))
    first = parsed.filter(F.col("depth") < CHILD_DEPTH).select(F.explode("members").alias("collection", "member"))
    children = F.from_json(F.to_json("member"), "map<string,variant>")
    return first.select("collection", F.explode(children).alias("key", "node")).unionByName(later)
