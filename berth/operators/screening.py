"""Form screening: card attempts, passenger forms, billing addresses, sign-ups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from berth.functions import (
    card_brand, card_number_clean, card_number_valid, cvv_valid, email_ok, is_blank_or_null, utf16_length,
)
from berth.schemas import PASSENGER_FIELDS

CARD_BRANDS = ["visa", "mastercard", "amex", "other"]
OUTCOMES = ["Wrong name", "Wrong card number", "Wrong CVV", "accepted"]


def screen_payments(payments: DataFrame) -> DataFrame:
    """Screen each card attempt as the payment form does; keep brand and last four digits only.

    The first failing check wins: the owner (NULL or under five UTF-16 code
    units, not trimmed), then the number, then the CVV.  Brand and expiry
    never block acceptance.
    """
    number = card_number_clean(F.col("card_number"))
    d = payments.select(
        "seq", "uid", "ts", "owner", "exp_month", "exp_year", number.alias("_number"), F.col("cvv"),
    ).withColumn("brand", card_brand(F.col("_number")))
    d = d.withColumn("number_valid", card_number_valid(F.col("_number"), F.col("brand")))
    d = d.withColumn("cvv_valid", cvv_valid(F.col("cvv")))
    owner_bad = F.col("owner").isNull() | (utf16_length(F.col("owner")) < 5)
    outcome = (
        F.when(owner_bad, "Wrong name")
        .when(~F.col("number_valid"), "Wrong card number")
        .when(~F.col("cvv_valid"), "Wrong CVV")
        .otherwise("accepted")
    )
    return d.select(
        "seq", "uid", "ts", "brand",
        F.when(F.col("number_valid"), F.substring(F.col("_number"), -4, 4)).alias("last4"),
        "number_valid", "cvv_valid", outcome.alias("outcome"),
        "owner", "exp_month", "exp_year",
    )


SCREEN_COLUMNS = ["seq", "uid", "ts", "brand", "last4", "number_valid", "cvv_valid", "outcome"]


def card_brand_summary(screened: DataFrame) -> DataFrame:
    """Attempts, valid numbers and accepted payments per brand; all four brands listed."""
    counts = screened.groupBy("brand").agg(
        F.count("*").alias("attempts"),
        F.count(F.when(F.col("number_valid"), 1)).alias("valid_numbers"),
        F.count(F.when(F.col("outcome") == "accepted", 1)).alias("accepted"),
    )
    brands = screened.sparkSession.createDataFrame([(b,) for b in CARD_BRANDS], "brand string")
    return brands.join(counts, "brand", "left").select(
        "brand", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("attempts", "valid_numbers", "accepted")]
    )


def _failures(checks: list[tuple[str, Column]]) -> Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))


def validate_passengers(forms: DataFrame) -> DataFrame:
    """Failed fields of each passenger form.

    Every field of passenger one is required (NULL or '' fails; spaces
    count as filled).  A non-empty e-mail of either passenger must be well
    formed.  DOB, ZIP and phone have no format rule.
    """
    checks: list[tuple[str, Column]] = []
    for f in PASSENGER_FIELDS:
        c = F.col(f"booking.passenger_one.{f}")
        bad = is_blank_or_null(c)
        if f == "email":
            bad = bad | ~F.coalesce(email_ok(c), F.lit(False))
        checks.append((f"passenger_one.{f}", bad))
    e2 = F.col("booking.passenger_two.email")
    checks.append(("passenger_two.email", ~is_blank_or_null(e2) & ~F.coalesce(email_ok(e2), F.lit(False))))
    failed = _failures(checks)
    return forms.select("seq", "uid", failed.alias("failed"), (F.size(failed) == 0).alias("valid"))


def validate_billing(payments: DataFrame) -> DataFrame:
    """Failed fields of each billing address entered with a payment (lengths in UTF-16 units)."""
    def b(f: str) -> Column:
        return F.col(f"billing.{f}")

    email_bad = utf16_length(b("email")) > 40
    checks = [
        ("street_address", is_blank_or_null(b("street_address")) | (utf16_length(b("street_address")) > 45)),
        ("city", is_blank_or_null(b("city")) | (utf16_length(b("city")) > 20)),
        ("zipcode", is_blank_or_null(b("zipcode")) | ~F.coalesce(b("zipcode").rlike(r"^[0-9]{1,5}\z"), F.lit(False))),
        ("email", is_blank_or_null(b("email")) | email_bad | ~F.coalesce(email_ok(b("email")), F.lit(False))),
    ]
    failed = _failures(checks)
    return payments.filter(F.col("billing").isNotNull()).select(
        "seq", "uid", failed.alias("failed"), (F.size(failed) == 0).alias("valid")
    )


PASSENGER_CHECKED_FIELDS = [f"passenger_one.{f}" for f in PASSENGER_FIELDS] + ["passenger_two.email"]


def form_error_rates(verdicts: DataFrame) -> DataFrame:
    """How often each checked field fails, over all forms; fields that never fail are absent.

    One pass counts every field at once; the counts are then turned into
    one row per field.
    """
    aggs = [F.count("*").alias("forms")] + [
        F.count(F.when(F.array_contains("failed", f), 1)).alias(f"_f{i}")
        for i, f in enumerate(PASSENGER_CHECKED_FIELDS)
    ]
    wide = verdicts.agg(*aggs)
    per_field = F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"_f{i}").alias("failures"))
        for i, f in enumerate(PASSENGER_CHECKED_FIELDS)
    ])
    return (
        wide.select("forms", F.inline(per_field))
        .filter(F.col("failures") > 0)
        .select("field", "failures", "forms", (F.col("failures") / F.col("forms")).alias("rate"))
    )


def admit_signups(attempts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Verdict of each sign-up attempt: 'bad_email', 'email_taken' or 'ok'.

    An address (compared lower-cased) is taken by an account created at or
    before the attempt, or by an earlier admitted attempt; so per address
    the first attempt not already taken by an account is the one admitted.
    The admitted attempt is found by an aggregation per address and marked
    by a join on (address, seq), which spreads a very common address over
    all partitions instead of one.
    """
    well_formed = F.coalesce(email_ok(F.col("email")), F.lit(False))
    a = attempts.select("seq", "ts", "client_id", "email", "first_name", "last_name").withColumn(
        "email_key", F.when(well_formed, F.lower(F.col("email"))))
    created = accounts.groupBy(F.lower(F.col("email")).alias("email_key")).agg(F.min("created_at").alias("_taken_at"))
    keyed = a.filter(F.col("email_key").isNotNull()).join(created, "email_key", "left")
    free = keyed.filter(F.col("_taken_at").isNull() | (F.col("ts") < F.col("_taken_at")))
    first_free = free.groupBy("email_key").agg(F.min("seq").alias("seq")).withColumn("_ok", F.lit(True))
    out = a.join(first_free, ["email_key", "seq"], "left")
    verdict = (
        F.when(F.col("email_key").isNull(), "bad_email")
        .when(F.col("_ok"), "ok")
        .otherwise("email_taken")
    )
    return out.select("seq", "ts", "email", verdict.alias("verdict"), "email_key", "client_id",
                      "first_name", "last_name")
