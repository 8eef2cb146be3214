"""Values stored by the booking and payment jobs, on small tables written by the test."""

from datetime import datetime

import pytest

from berth.plans import intake_jobs
from berth.schemas import TABLES

PASSENGER = ("Ada", "Stone", "1990-01-01", "Reno", "NV", "89501", "ada@example.com", "7755550100")
TOKENS = ("rome", "May 1, 2027", "May 8, 2027", "Suite", "$900")


@pytest.fixture()
def folder(spark, tmp_path):
    def write(name, rows):
        spark.createDataFrame(rows, TABLES[name]).write.parquet(f"{tmp_path}/{name}.parquet")

    def at(n):
        return datetime(2026, 1, 1 + n)

    old = (PASSENGER, PASSENGER, "oslo", *TOKENS[1:], "ada@example.com")
    write("user_writes", [(1, at(0), "u1", "signup", ("Ada", "Stone"), None, None, None), (2, at(0), "u1", "booking", None, old, None, None)])
    # Card numbers and names are made up for the test.
    pay = {"seq": 5, "ts": at(1), "uid": "u1", "owner": "Ada Stone", "card_number": "4111111111111111", "cvv": "123", "exp_month": "01", "exp_year": "2030"}
    attempts = [pay, pay | {"seq": 6, "owner": "Ada"}, pay | {"seq": 7, "uid": "u2", "card_number": "4111111111111112"}]
    write("payment_attempts", [tuple(a.get(f.name) for f in TABLES["payment_attempts"]) for a in attempts])
    return str(tmp_path)


def test_only_accepted_cards_are_stored(spark, folder):
    rows = {r["uid"]: r for r in intake_jobs.upsert_cards(spark, folder).collect()}
    assert set(rows) == {"u1"}
    stored = rows["u1"]
    assert (stored["card_last4"], stored["card_owner"], stored["card_seq"]) == ("1111", "Ada Stone", 5)
    assert (stored["first_name"], stored["booking_destination"]) == ("Ada", "oslo")


def test_payment_intake_gives_every_attempt_one_verdict(spark, folder):
    for _ in range(2):
        verdicts = {r["seq"]: r["outcome"] for r in intake_jobs.payment_intake(spark, folder).collect()}
        assert verdicts == {5: "accepted", 6: "Wrong name", 7: "Wrong card number"}


def test_booking_intake_stores_valid_forms(spark, sf0001):
    first = intake_jobs.booking_intake(spark, sf0001)
    again = intake_jobs.booking_intake(spark, sf0001)
    assert first.count() == again.count() > 0
    valid = intake_jobs.sc.validate_passengers(intake_jobs.Tables(spark, sf0001).booking_forms).filter("valid")
    stored = first.join(valid.select("seq"), first["booking_seq"] == valid["seq"], "left_semi")
    assert stored.count() > 0
    invalid = intake_jobs.sc.validate_passengers(intake_jobs.Tables(spark, sf0001).booking_forms).filter("NOT valid").select("seq")
    delivered = intake_jobs.Tables(spark, sf0001).user_writes.select("seq")
    assert first.join(invalid.join(delivered, "seq", "left_anti"), first["booking_seq"] == invalid["seq"], "left_semi").count() == 0
