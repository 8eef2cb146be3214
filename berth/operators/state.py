"""The user document state and the fold of writes into it.

The document has four field groups, each owned by one kind of write:
signup (the two names), booking, card and confirm (the confirmation
number).  A signup write replaces the whole document; the other writes
replace only their own group.  Because the groups are disjoint, the state
after applying writes one by one in seq order is, per uid:

* each group's payload from its highest-seq write, and
* every group whose seq is below the highest signup seq cleared.

That makes the fold a single ``groupBy('uid')`` of per-group maxima.  A
maximum is insensitive to row order, repeated rows and how the log is split
into pieces, and it has a map-side partial step, so a hot uid (say, a desk
account writing a large share of all rows) is reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from berth.schemas import BOOKING, CARD, CARD_FIELDS, PASSENGER_FIELDS, SEQ_COLUMNS, SIGNUP, STATE_COLUMNS, TOKEN_FIELDS
from berth.sources.writes import has_valid_uid, payload_present

WRITE_COLUMNS = ["uid", "seq", "kind", "signup", "booking", "card", "confirmation_number"]
GROUP_PAYLOAD = {"signup": "signup", "booking": "booking", "card": "card", "confirm": "confirmation_number"}


#: Marks that end a user key in a page address.
KEY_ENDS = "&#% "
PAYLOAD_TYPES = {"signup": SIGNUP, "booking": BOOKING, "card": CARD}
#: What a booking was made for, without its travellers.
SELECTION = [f"booking.{f}" for f in TOKEN_FIELDS]


def _write_rows(writes: DataFrame) -> DataFrame:
    return writes.select(*WRITE_COLUMNS)


def _payload(name: str, fields: Collection[str] | None) -> Column:
    """The payload column ``name``, with every field that is not in ``fields`` NULL and so never read."""
    if fields is None or name not in PAYLOAD_TYPES:
        return F.col(name)
    return F.struct(*[
        (F.col(f"{name}.{f.name}") if f"{name}.{f.name}" in fields else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in PAYLOAD_TYPES[name]
    ])


def group_maxima(fields: Collection[str] | None = None) -> list[Column]:
    """Per-group maxima of (seq, payload) over valid writes: the fold's aggregation, usable in streams.

    Each group's validity (exact kind, payload present) is part of its own
    aggregate, so a job that reads one group never reads the others' columns.
    ``fields`` names the payload fields to carry, such as "booking.destination".
    """
    kind = F.col("kind")
    return [
        F.max(F.when((kind == k) & payload_present(k), F.struct(F.col("seq").alias("seq"), _payload(p, fields).alias("v"))))
        .alias(k)
        for k, p in GROUP_PAYLOAD.items()
    ]


def fold_writes(writes: DataFrame, require_any: bool = True, fields: Collection[str] | None = None) -> DataFrame:
    """Fold writes (invalid ones and copies allowed) into the nested state, one row per uid.

    With ``require_any`` only uids with at least one valid write are kept;
    callers that filter on one group anyway may skip it so the other groups'
    columns are never read.  Jobs that need few payload fields name them in
    ``fields``; all others are then NULL, neither read nor shuffled.
    """
    folded = _write_rows(writes.filter(has_valid_uid())).groupBy("uid").agg(*group_maxima(fields))
    if require_any:
        folded = folded.filter(F.col("signup").isNotNull() | F.col("booking").isNotNull()
                               | F.col("card").isNotNull() | F.col("confirm").isNotNull())
    return resolve_groups(folded)


def damaged_keys(keys: DataFrame, accounts: DataFrame) -> DataFrame:
    """(uid, account) for keys (uid) that are no account but start with one, followed by a mark that ends it.

    The marks are those that cut a key off or run on behind it in a page
    address.  Of several accounts the longest is meant.
    """
    unknown = keys.join(accounts.select("uid"), "uid", "left_anti")
    ends = F.filter(F.sequence(F.lit(2), F.greatest(F.length("uid"), F.lit(2))), lambda i: F.col("uid").substr(i, F.lit(1)).isin(*KEY_ENDS))
    starts = unknown.select(F.col("uid").alias("damaged"), F.explode(F.transform(ends, lambda i: F.col("uid").substr(F.lit(1), i - 1))).alias("uid"))
    return starts.join(accounts.select("uid"), "uid", "left_semi").groupBy(F.col("damaged").alias("uid")).agg(F.max_by("uid", F.length("uid")).alias("account"))


def rekey(folded: DataFrame, keys: DataFrame) -> DataFrame:
    """Per-group maxima (see ``group_maxima``) with each uid in ``keys`` (uid, account) merged into its account."""
    owner = F.coalesce("account", "uid")
    return folded.join(keys, "uid", "left").groupBy(owner.alias("uid")).agg(*[F.max(k).alias(k) for k in GROUP_PAYLOAD])


def resolve_groups(folded: DataFrame) -> DataFrame:
    """Nested state from per-group maxima: groups older than the latest signup are cleared."""
    reset = F.col("signup.seq")
    out = [F.col("uid"), F.col("signup.v").alias("signup"), reset.alias("signup_seq")]
    for k in ("booking", "card", "confirm"):
        visible = F.col(k).isNotNull() & (reset.isNull() | (F.col(f"{k}.seq") > reset))
        out.append(F.when(visible, F.col(f"{k}.v")).alias(GROUP_PAYLOAD[k]))
        out.append(F.when(visible, F.col(f"{k}.seq")).alias(SEQ_COLUMNS[k]))
    return folded.select(*out)


def state_as_writes(state: DataFrame) -> DataFrame:
    """The writes that rebuild a nested state: one per non-NULL group.

    Folding these together with newer writes gives the same state as folding
    the full log, so a snapshot can be brought up to date from new writes
    alone.
    """
    def one(kind: str, seq: str, payload: str) -> Column:
        cols = {c: F.lit(None) for c in ("signup", "booking", "card", "confirmation_number")}
        cols[payload] = F.col(payload)
        return F.when(
            F.col(seq).isNotNull(),
            F.struct(
                F.col(seq).alias("seq"), F.lit(kind).alias("kind"),
                *[cols[c].cast(state.schema[c].dataType).alias(c) for c in ("signup", "booking", "card", "confirmation_number")],
            ),
        )

    parts = F.array(*[one(k, SEQ_COLUMNS[k], GROUP_PAYLOAD[k]) for k in GROUP_PAYLOAD])
    return (
        state.select("uid", F.inline(F.filter(parts, lambda x: x.isNotNull())))
        .select(*WRITE_COLUMNS)
    )


def merge_into_state(state: DataFrame, writes: DataFrame) -> DataFrame:
    """Apply valid ``writes`` to a nested ``state``; equals folding the full log."""
    return fold_writes(state_as_writes(state).unionByName(_write_rows(writes)))


def flatten_state(state: DataFrame) -> DataFrame:
    """Nested state to the published flat columns."""
    cols = [
        F.col("uid"),
        F.col("signup.first_name").alias("first_name"),
        F.col("signup.last_name").alias("last_name"),
        F.col("signup_seq"),
    ]
    for slot, name in (("p1", "passenger_one"), ("p2", "passenger_two")):
        cols += [F.col(f"booking.{name}.{f}").alias(f"booking_{slot}_{f}") for f in PASSENGER_FIELDS]
    cols += [F.col(f"booking.{f}").alias(f"booking_{f}") for f in TOKEN_FIELDS]
    cols += [F.col("booking.email").alias("booking_email"), F.col("booking_seq")]
    cols += [F.col(f"card.{f}").alias(f"card_{f}") for f in CARD_FIELDS]
    cols += [F.col("card_seq"), F.col("confirmation_number"), F.col("confirm_seq")]
    return state.select(*cols)


def nest_state(flat: DataFrame) -> DataFrame:
    """Flat state columns back to the nested form."""
    def passenger(slot: str) -> Column:
        return F.struct(*[F.col(f"booking_{slot}_{f}").alias(f) for f in PASSENGER_FIELDS])

    booking = F.struct(
        passenger("p1").alias("passenger_one"),
        passenger("p2").alias("passenger_two"),
        *[F.col(f"booking_{f}").alias(f) for f in TOKEN_FIELDS],
        F.col("booking_email").alias("email"),
    )
    card = F.struct(*[F.col(f"card_{f}").alias(f) for f in CARD_FIELDS])
    signup = F.struct(F.col("first_name").alias("first_name"), F.col("last_name").alias("last_name"))
    return flat.select(
        "uid",
        F.when(F.col("signup_seq").isNotNull(), signup).alias("signup"), "signup_seq",
        F.when(F.col("booking_seq").isNotNull(), booking).alias("booking"), "booking_seq",
        F.when(F.col("card_seq").isNotNull(), card).alias("card"), "card_seq",
        "confirmation_number", "confirm_seq",
    )


def replay(writes: DataFrame, require_any: bool = True, fields: Collection[str] | None = None) -> DataFrame:
    """Current nested state from a raw write log."""
    return fold_writes(writes, require_any, fields)


def replay_flat(writes: DataFrame, require_any: bool = True, fields: Collection[str] | None = None) -> DataFrame:
    """Current state from a raw write log, in the published flat columns."""
    return flatten_state(replay(writes, require_any, fields)).select(*STATE_COLUMNS)
