"""Jobs about account holders: what an export may hold, whose damaged keys are mended, and what new profiles hold."""

import json

from berth.operators import state as st
from berth.plans import checkout_jobs, intake_jobs
from berth.sources import Tables


def test_export_holds_no_card_number_or_security_code(spark, sf0001):
    numbers = {r["seq"]: r["card_number"] for r in Tables(spark, sf0001).payment_attempts.collect()}
    rows = checkout_jobs.personal_data_export(spark, sf0001).filter("source = 'payment_attempts'").collect()
    assert rows
    for row in rows:
        record = json.loads(row["record"])
        assert "cvv" not in record and record.get("card_number", "") == (numbers[row["seq"]] or "")[-4:]


def test_damaged_keys_go_to_the_longest_account(spark):
    keys = spark.createDataFrame([(k,) for k in ("ab", "ab&x=1", "ab#c d", "ab c", "abc", "x&ab", "&ab", "a")], "uid string")
    accounts = spark.createDataFrame([("ab",), ("ab#c",), ("",)], "uid string")
    assert {r["uid"]: r["account"] for r in st.damaged_keys(keys, accounts).collect()} == {"ab&x=1": "ab", "ab#c d": "ab#c", "ab c": "ab"}


def test_every_admitted_signup_gets_an_empty_profile(spark, sf0001):
    t = Tables(spark, sf0001)
    admitted = {r["seq"]: r["email"] for r in intake_jobs.sc.admit_signups(t.signup_attempts, t.accounts).filter("verdict = 'ok'").collect()}
    profiles = intake_jobs.insert_profiles(spark, sf0001).collect()
    assert {r["seq"]: r["email"] for r in profiles} == admitted and len({r["profile_id"] for r in profiles}) == len(admitted) > 0
    assert {(r["destination"], r["suite"], r["date"], r["confirmation_num"]) for r in profiles} == {("", "", "", "")}
