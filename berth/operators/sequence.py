"""Per-key ordered scans that stay balanced when one key is huge.

Sessions, gates and version histories need, for each row, something about
the rows before or after it of the same key: the previous row, the next
event, the latest sign-in.  A plain window partitioned by the key puts
every row of a key in one task, so one browser or account holding a third
of all rows would serialise the job.

These operators split each key's rows into *chunks* of the ordering column
(``(order - min) div width``, the same cut for every key).  The window runs
per (key, chunk); a small per-chunk summary, windowed per key over chunk
numbers only, carries values across chunk borders.  The widest task then
holds at most one chunk, and the summary holds one row per (key, chunk).
Key columns must not be NULL.

``chunking_for`` picks the width from the range that holds all but the
outermost values, so that a single stray value does not stretch the chunks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

DEFAULT_ROWS_PER_CHUNK = 4_000_000


@dataclass(frozen=True)
class Chunking:
    """How to cut the ordering column into chunks: ``(order - origin) div width``."""

    origin: int
    width: int


def chunking_for(df: DataFrame, order: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> Chunking:
    """Chunk width giving about ``rows_per_chunk`` rows per chunk over the whole table.

    One small aggregation over the ordering column (the 1st and 99th
    percentile, and the count); values outside get chunks of the same width.
    """
    row = df.agg(F.percentile_approx(order, [0.01, 0.99]).alias("ends"), F.count(order).alias("n")).first()
    if row is None or row["n"] == 0:
        return Chunking(0, 1)
    lo, hi, n = int(row["ends"][0]), int(row["ends"][1]), int(row["n"])
    span = hi - lo + 1
    width = max(1, -(-span * rows_per_chunk // n))
    return Chunking(lo, width)


def _chunk_col(order: str, chunking: Chunking) -> Column:
    """Never NULL, so that no join adds a filter to one of the two uses of a shuffle."""
    return F.coalesce(F.floor((F.col(order) - F.lit(chunking.origin)) / F.lit(float(chunking.width))).cast("bigint"), F.lit(0).cast("bigint"))


CHUNK = "_chunk"


def with_chunks(df: DataFrame, order: str, chunking: Chunking) -> DataFrame:
    """``df`` with its chunk column; kept when already there so chained scans share one shuffle."""
    return df if CHUNK in df.columns else df.withColumn(CHUNK, _chunk_col(order, chunking))


def _finish(df: DataFrame, keep_chunk: bool, *temps: str) -> DataFrame:
    return df.drop(*temps) if keep_chunk else df.drop(CHUNK, *temps)


def _whole_row(df: DataFrame, order: list[str], chained: bool) -> Column:
    """The first row of a group with all its columns, to be tested for NULL in the group's summary.

    The summary would otherwise read fewer columns than the rows it is joined
    to, and Spark would scan and shuffle the table once for each of the two.
    A scan whose rows go on to further scans does without: there the wider
    summaries cost more than they save.
    """
    return F.lit(True).alias("_row") if chained else F.min(F.struct(*[F.col(c).alias(f"_c{i}") for i, c in enumerate([*order, *df.columns])])).alias("_row")


def first_copy(df: DataFrame, keys: list[str], order: str, chunking: Chunking) -> DataFrame:
    """Keep one row per (key, order value): repeated deliveries of a row collapse.

    It runs on the chunk partitioning the scans use, so it adds no shuffle
    of its own; the chunk column is kept for the scans that follow.
    """
    d = with_chunks(df, order, chunking).repartition(*keys, CHUNK)
    w = Window.partitionBy(*keys, CHUNK).orderBy(order)
    repeats = F.lag(order).over(w).eqNullSafe(F.col(order)) & (F.row_number().over(w) > 1)
    return d.withColumn("_copy", repeats).filter(~F.col("_copy")).drop("_copy")


def carry_last(df: DataFrame, keys: list[str], order: list[str], value: str, out: str,
               chunking: Chunking, inclusive: bool = True, keep_chunk: bool = False) -> DataFrame:
    """For each row, the last non-NULL ``value`` of its key up to the row in ``order``.

    ``order[0]`` is the chunked column; further columns break ties.  With
    ``inclusive=False`` the row itself is excluded (a lag over non-NULL
    values).
    """
    return _carry(df, keys, order, {value: out}, chunking, inclusive, keep_chunk, forward=True)


def carry_last_each(df: DataFrame, keys: list[str], order: list[str], values: dict[str, str], chunking: Chunking) -> DataFrame:
    """``carry_last`` for several columns in one scan; ``values`` names the output column of each."""
    return _carry(df, keys, order, values, chunking, inclusive=True, keep_chunk=False, forward=True)


def carry_first(df: DataFrame, keys: list[str], order: list[str], value: str, out: str,
                chunking: Chunking, inclusive: bool = False, keep_chunk: bool = False) -> DataFrame:
    """For each row, the first non-NULL ``value`` of its key after the row in ``order``.

    With ``inclusive=True`` the row itself counts (a backward fill).
    """
    return _carry(df, keys, order, {value: out}, chunking, inclusive, keep_chunk, forward=False)


def _carry(df: DataFrame, keys: list[str], order: list[str], values: dict[str, str], chunking: Chunking,
           inclusive: bool, keep_chunk: bool, forward: bool) -> DataFrame:
    """Each row's nearest non-NULL values before it (``forward``) or after it.

    Values from after a row are found by scanning backwards: a window that
    reaches to the end of its partition is computed anew for every row, one
    that starts at the beginning grows by a row at a time.  The chunk summary
    is aggregated from the windowed rows, so both read the same shuffle.
    """
    d = with_chunks(df, order[0], chunking)

    def scan(columns: list[str], by: list[str], end: int) -> WindowSpec:
        return Window.partitionBy(*columns).orderBy(*[F.col(o) if forward else F.col(o).desc() for o in by]).rowsBetween(Window.unboundedPreceding, end)

    near = scan([*keys, CHUNK], order, Window.currentRow if inclusive else -1)
    d = d.select("*", *[F.last(v, ignorenulls=True).over(near).alias(f"_near{i}") for i, v in enumerate(values)])
    place = [F.col(o).alias(f"_o{i}") for i, o in enumerate(order)]
    outermost = F.max if forward else F.min
    ends = [outermost(F.when(F.col(v).isNotNull(), F.struct(*place, F.col(v).alias("v")))).alias(f"_end{i}") for i, v in enumerate(values)]
    per_chunk = d.groupBy(*keys, CHUNK).agg(*ends, _whole_row(d, order, keep_chunk)).select(
        *keys, CHUNK, *[F.when(F.col("_row").isNotNull(), F.col(f"_end{i}")).alias(f"_end{i}") for i in range(len(values))])
    far = scan(keys, [CHUNK], -1)
    carried = per_chunk.select(*keys, CHUNK, *[F.last(f"_end{i}", ignorenulls=True).over(far).alias(f"_far{i}") for i in range(len(values))])
    joined = d.join(carried, [*keys, CHUNK]).withColumns({out: F.coalesce(f"_near{i}", f"_far{i}.v") for i, out in enumerate(values.values())})
    return _finish(joined, keep_chunk, *[f"{name}{i}" for name in ("_near", "_far") for i in range(len(values))])


def rank_within(df: DataFrame, keys: list[str], order: list[str], out: str, chunking: Chunking,
                keep_chunk: bool = False) -> DataFrame:
    """1-based position of each row among its key's rows in ``order``."""
    d = with_chunks(df, order[0], chunking)
    d = d.withColumn("_pos", F.row_number().over(Window.partitionBy(*keys, CHUNK).orderBy(*order)))
    counts = d.groupBy(*keys, CHUNK).agg(F.max("_pos").alias("_n"))
    wc = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, CHUNK, F.coalesce(F.sum("_n").over(wc), F.lit(0)).alias("_offset"))
    joined = d.join(offsets, [*keys, CHUNK]).withColumn(out, (F.col("_offset") + F.col("_pos")).cast("int"))
    return _finish(joined, keep_chunk, "_pos", "_offset")
