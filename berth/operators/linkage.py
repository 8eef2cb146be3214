"""Accounts that probably belong to the same person, by misspelled names and mailboxes.

All pairs within the allowed distances are found without comparing every
account with every other.  Different names are compared first, each once
however common it is: names one edit apart have a text in common after
removing at most one character from each.  Accounts then meet all accounts of
such a name.  Only where a name is common do they meet by parts of their
mailboxes instead: of three parts of one mailbox at least one stands unchanged,
at most two places off, in any mailbox two edits away.  Looking for all these
parts takes many rows an account, which few namesakes do not repay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berth.functions.text import strip_ws
from berth.operators.travellers import normal_name

NAME_EDITS, MAILBOX_EDITS = 1, 2
#: A name of more accounts than this is common.
COMMON = 1000


def account_people(accounts: DataFrame, state: DataFrame) -> DataFrame:
    """(uid, name, mailbox) of the accounts whose user has a first and a last name."""
    first, last = normal_name(F.col("first_name")), normal_name(F.col("last_name"))
    named = state.select("uid", first.alias("first"), last.alias("last")).filter("first <> '' AND last <> ''")
    mailbox = F.lower(F.regexp_replace(strip_ws(F.col("email")), r"@[^@]*\z", ""))
    return accounts.select("uid", mailbox.alias("mailbox")).join(named, "uid").select("uid", F.concat("first", F.lit(" "), "last").alias("name"), "mailbox")


def similar_names(names: DataFrame) -> DataFrame:
    """(name, other, name_distance) for all ordered pairs of distinct names at most one edit apart, equal ones included."""
    shorter = F.transform(F.sequence(F.lit(1), F.length("name")), lambda i: F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.length("name"))))
    keyed = names.select("name", F.explode(F.array_union(F.array("name"), shorter)).alias("key"))
    distance = F.levenshtein("name", "other", NAME_EDITS)
    return keyed.join(keyed.withColumnRenamed("name", "other"), "key").select("name", "other").distinct().withColumn("name_distance", distance).filter("name_distance >= 0")


def duplicate_accounts(people: DataFrame, common: int = COMMON) -> DataFrame:
    """(uid_a, uid_b, name_distance, mailbox_distance) for every pair within both distances, the smaller uid first."""
    third = F.length("mailbox") / 3
    parts = [F.struct(F.length("mailbox").alias("size"), F.lit(i).alias("part"),
                      F.substring("mailbox", (F.floor(third * i) + 1).cast("int"), (F.floor(third * (i + 1)) - F.floor(third * i)).cast("int")).alias("piece")) for i in range(3)]
    names = people.groupBy("name").agg((F.count("*") > common).alias("common"))
    # One place where all accounts of a name meet.
    anywhere = F.array(F.struct(F.lit(-1).alias("size"), F.lit(-1).alias("part"), F.lit("").alias("piece")))
    stored = people.join(names, "name").select(
        F.col("uid").alias("uid_a"), F.col("name").alias("other"), F.col("mailbox").alias("mailbox_a"), F.inline(F.when(F.col("common"), F.array(*parts)).otherwise(anywhere)))

    def piece_of(part: int, longer: int, off: int):
        """What stands ``off`` places from where a mailbox ``longer`` characters shorter has its part."""
        size = F.length("mailbox") - longer
        begin, end = F.floor(size / 3 * part), F.floor(size / 3 * (part + 1))
        piece = F.substring("mailbox", (begin + off + 1).cast("int"), (end - begin).cast("int"))
        return F.when((size >= 0) & (begin + off >= 0), F.struct(size.alias("size"), F.lit(part).alias("part"), piece.alias("piece")))

    edits = range(-MAILBOX_EDITS, MAILBOX_EDITS + 1)
    # Before part i lie at most i edits, and after it at most two less i.
    places = [piece_of(part, longer, off) for part in range(3) for longer in edits for off in edits if abs(off) <= part and abs(longer - off) <= MAILBOX_EDITS - part]
    similar = similar_names(names.select("name")).join(names.withColumnRenamed("name", "other"), "other")
    sought = people.join(similar, "name").select(
        F.col("uid").alias("uid_b"), "other", "name_distance", F.col("mailbox").alias("mailbox_b"),
        F.inline(F.when(F.col("common"), F.array_distinct(F.array_compact(F.array(*places)))).otherwise(anywhere)))
    pairs = sought.join(stored, ["other", "size", "part", "piece"]).filter("uid_a < uid_b")
    distance = F.levenshtein("mailbox_a", "mailbox_b", MAILBOX_EDITS)
    return pairs.withColumn("mailbox_distance", distance).filter("mailbox_distance >= 0").select("uid_a", "uid_b", "name_distance", "mailbox_distance").distinct()
