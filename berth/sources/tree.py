"""The site's keyed document tree: export of user state and loading it back.

The site's store keeps one JSON document per uid under its own field
names.  An export is line-delimited shards, each line one object
``{uid: document}``; a load reads such shards back into typed state rows
and sets aside every child that is not a document (a number, string, array
or null under a key).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from berth.schemas import CARD_FIELDS, PASSENGER_FIELDS, TOKEN_FIELDS

# Site field names of a passenger, in our field order.
SITE_PASSENGER = ["firstName", "lastName", "DOB", "city", "state", "Zip", "email", "phoneNumber"]
# Site field names of the booking tokens, in our field order.
SITE_TOKENS = ["destination", "startDate", "endDate", "roomType", "roomPrice"]
# Site field names of the card group, in our field order.
SITE_CARD = ["owner", "brand", "last4", "expirationMonth", "expirationYear"]

_P = "struct<" + ",".join(f"`{s}`:string" for s in SITE_PASSENGER) + ">"
SITE_DOCUMENT = (
    "struct<firstName:string,lastName:string,"
    f"passengerOne:{_P},passengerTwo:{_P},"
    + ",".join(f"{s}:string" for s in SITE_TOKENS)
    + ",email:string,"
    + "cardInfo:struct<" + ",".join(f"{s}:string" for s in SITE_CARD) + ">,"
    + "confirmationNumber:bigint>"
)


def _site_passenger(prefix: str) -> Column:
    return F.struct(*[F.col(f"booking_{prefix}_{ours}").alias(site) for ours, site in zip(PASSENGER_FIELDS, SITE_PASSENGER)])


def export_user_tree(state: DataFrame) -> DataFrame:
    """(uid, document) with the site's field names; NULL groups and fields are left out."""
    has_booking = F.col("booking_seq").isNotNull()
    has_card = F.col("card_seq").isNotNull()
    doc = F.struct(
        F.col("first_name").alias("firstName"),
        F.col("last_name").alias("lastName"),
        F.when(has_booking, _site_passenger("p1")).alias("passengerOne"),
        F.when(has_booking, _site_passenger("p2")).alias("passengerTwo"),
        *[F.col(f"booking_{ours}").alias(site) for ours, site in zip(TOKEN_FIELDS, SITE_TOKENS)],
        F.col("booking_email").alias("email"),
        F.when(has_card, F.struct(*[F.col(f"card_{ours}").alias(site) for ours, site in zip(CARD_FIELDS, SITE_CARD)]))
        .alias("cardInfo"),
        F.col("confirmation_number").alias("confirmationNumber"),
    )
    return state.select("uid", F.to_json(doc, {"ignoreNullFields": "true"}).alias("document"))


def tree_lines(exported: DataFrame) -> DataFrame:
    """One text line ``{uid: document}`` per exported row."""
    line = F.concat(F.lit("{"), F.to_json(F.array(F.col("uid"))).substr(F.lit(2), F.length(F.to_json(F.array("uid"))) - 2),
                    F.lit(":"), F.col("document"), F.lit("}"))
    return exported.select(line.alias("value"))


def write_user_tree(exported: DataFrame, path: str) -> None:
    """Write line-delimited shards to ``path``, a folder that must not exist yet."""
    tree_lines(exported).write.text(path)


def is_document() -> Column:
    """True where the variant ``node`` is a JSON object."""
    return F.coalesce(F.schema_of_variant("node").startswith("OBJECT"), F.lit(False))


def rejected(nodes: DataFrame) -> DataFrame:
    """(key, raw) of the children that are no documents."""
    return nodes.filter(~is_document()).select("key", F.when(F.col("node").isNotNull(), F.to_json("node")).alias("raw"))


def typed_users(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(users, rejects) from children (key, node) of the user collection."""
    docs = nodes.filter(is_document()).select(
        F.col("key").alias("uid"), F.try_variant_get("node", "$", SITE_DOCUMENT).alias("d"))
    cols = [F.col("uid"), F.col("d.firstName").alias("first_name"), F.col("d.lastName").alias("last_name")]
    for prefix, site_slot in (("p1", "passengerOne"), ("p2", "passengerTwo")):
        cols += [F.col(f"d.{site_slot}.`{site}`").alias(f"booking_{prefix}_{ours}")
                 for ours, site in zip(PASSENGER_FIELDS, SITE_PASSENGER)]
    cols += [F.col(f"d.{site}").alias(f"booking_{ours}") for ours, site in zip(TOKEN_FIELDS, SITE_TOKENS)]
    cols.append(F.col("d.email").alias("booking_email"))
    cols += [F.col(f"d.cardInfo.{site}").alias(f"card_{ours}") for ours, site in zip(CARD_FIELDS, SITE_CARD)]
    cols.append(F.col("d.confirmationNumber").alias("confirmation_number"))
    return docs.select(*cols), rejected(nodes)


def read_user_tree(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(users, rejects) from line-delimited tree shards.

    Each child is parsed as a JSON variant: objects become typed rows with
    the flat state columns (missing fields NULL, unknown fields ignored);
    any other child becomes a reject with its key and raw text.  A line that
    is no JSON object (cut short, an array, a number, null) is a reject
    without a key; blank lines are skipped.
    """
    lines = spark.read.text(path).withColumn("children", F.from_json("value", "map<string,variant>"))
    nodes = lines.select(F.explode("children").alias("key", "node"))
    users, rejects = typed_users(nodes)
    malformed = lines.filter(F.col("children").isNull() & (F.trim("value") != "")).select(F.lit(None).cast("string").alias("key"), F.col("value").alias("raw"))
    return users, rejects.unionByName(malformed)


LOADED_COLUMNS = (
    ["uid", "first_name", "last_name"]
    + [f"booking_p1_{f}" for f in PASSENGER_FIELDS]
    + [f"booking_p2_{f}" for f in PASSENGER_FIELDS]
    + [f"booking_{f}" for f in TOKEN_FIELDS]
    + ["booking_email"]
    + [f"card_{f}" for f in CARD_FIELDS]
    + ["confirmation_number"]
)
