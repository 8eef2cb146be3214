"""Hand-made rows for the rules of the site's forms, pages and document writes.

All names, addresses, card numbers and keys below are made up for the tests.
"""

from datetime import datetime

from pyspark.sql import functions as F
from berth.operators import journeys as jr
from berth.operators import screening as sc
from berth.operators import state as st
from berth.operators import views
from berth.operators.selections import decode_selections
from berth.schemas import TABLES

P_FULL = ("Ann", "Lee", "1/2/1990", "Town", "ST", "12345", "ann@example.com", "555")
P_BLANK = ("",) * 8


def booking(dest="Azores", start="3/04/2026", end="3/14/2026", room="Ocean%20View%20A", price="$449.00",
            p1=P_FULL, p2=P_BLANK):
    return {"passenger_one": dict(zip(["first_name", "last_name", "dob", "city", "state", "zip", "email",
                                       "phone_number"], p1)),
            "passenger_two": dict(zip(["first_name", "last_name", "dob", "city", "state", "zip", "email",
                                       "phone_number"], p2)),
            "destination": dest, "start_date": start, "end_date": end, "room_type": room, "room_price": price,
            "email": "desk@example.com"}


def write(seq, uid, kind, payload=None):
    row = {"seq": seq, "ts": datetime(2026, 1, 1, 0, 0, seq % 60), "uid": uid, "kind": kind,
           "signup": None, "booking": None, "card": None, "confirmation_number": None}
    if kind == "signup":
        row["signup"] = payload or {"first_name": f"F{seq}", "last_name": f"L{seq}"}
    elif kind == "booking":
        row["booking"] = payload or booking()
    elif kind == "card":
        row["card"] = payload or {"owner": "Ann Lee", "brand": "visa", "last4": "1111", "exp_month": "01",
                                  "exp_year": "29"}
    elif kind == "confirm":
        row["confirmation_number"] = payload if payload is not None else 1000 + seq
    return row


def writes_df(spark, rows):
    return spark.createDataFrame(rows, TABLES["user_writes"])


def state_of(spark, rows):
    return {r["uid"]: r for r in st.replay_flat(writes_df(spark, rows)).collect()}


def test_signup_replaces_whole_document(spark):
    s = state_of(spark, [write(1, "u1", "booking"), write(2, "u1", "card"), write(3, "u1", "signup")])
    row = s["u1"]
    assert row["first_name"] == "F3" and row["booking_seq"] is None and row["card_seq"] is None


def test_new_booking_keeps_old_card_and_number(spark):
    rows = [write(1, "u1", "booking", booking(dest="A")), write(2, "u1", "card"), write(3, "u1", "confirm"),
            write(4, "u1", "booking", booking(dest="B"))]
    row = state_of(spark, rows)["u1"]
    assert row["booking_destination"] == "B" and row["card_seq"] == 2 and row["confirmation_number"] == 1003


def test_blank_second_passenger_is_kept_as_empty_strings(spark):
    rows = [write(1, "u1", "booking", booking(p2=P_FULL)), write(2, "u1", "booking", booking(p2=P_BLANK))]
    row = state_of(spark, rows)["u1"]
    assert [row[f"booking_p2_{f}"] for f in ("first_name", "email", "phone_number")] == ["", "", ""]


def test_invalid_writes_are_ignored(spark):
    bad_kind = write(5, "u1", "signup")
    bad_kind["kind"] = "Booking"
    spaced = write(6, "u1", "card")
    spaced["kind"] = "card "
    missing = write(7, "u1", "booking")
    missing["booking"]["room_price"] = None
    empty_uid = write(8, "", "signup")
    s = state_of(spark, [write(1, "u1", "signup"), bad_kind, spaced, missing, empty_uid])
    assert set(s) == {"u1"} and s["u1"]["signup_seq"] == 1 and s["u1"]["booking_seq"] is None


def test_late_signup_with_lower_seq_does_not_clear_newer_booking(spark):
    rows = [write(9, "u1", "booking"), write(3, "u1", "signup")]
    row = state_of(spark, rows)["u1"]
    assert row["booking_seq"] == 9 and row["signup_seq"] == 3


def test_cart_decodes_only_two_spaces_and_skips_users_without_booking(spark):
    rows = [write(1, "u1", "booking", booking(room="A%20B%20C%20D")), write(2, "u2", "signup")]
    carts = views.cart_view(st.replay_flat(writes_df(spark, rows))).collect()
    assert [(c["uid"], c["room"], c["dates"]) for c in carts] == [("u1", "A B C%20D", "3/04/2026 to 3/14/2026")]


def requests_df(spark, rows):
    return spark.createDataFrame(
        [(seq, datetime(2026, 1, 1, 0, 0, 0), client, url) for seq, client, url in rows], TABLES["page_requests"])


def test_decode_complete_and_short_selections(spark):
    df = requests_df(spark, [
        (1, "c", "https://h.test/passenger.html?Cuba&6/04/2019&6/09/2019&Gold%20Suite%201&$499.99"),
        (2, "c", "https://h.test/passenger.html?Cuba&6/04/2019"),
        (3, "c", "https://h.test/dates.html?Cuba&x"),
        (4, "c", "https://h.test/room.html?Cuba&13/40/2019&6/09/2019#frag"),
    ])
    got = {r["seq"]: r for r in decode_selections(df).collect()}
    assert got[1]["complete"] and got[1]["room_type"] == "Gold Suite 1" and float(got[1]["room_price"]) == 499.99
    assert str(got[1]["start_date"]) == "2019-06-04"
    assert not got[2]["complete"] and got[2]["end_date"] is None and got[2]["room_type"] is None
    assert got[3]["destination"] == "Cuba&x" and got[3]["start_date"] is None
    assert got[4]["start_date"] is None and str(got[4]["end_date"]) == "2019-06-09"


def payments_df(spark, rows):
    out = []
    for seq, owner, number, cvv in rows:
        out.append((seq, datetime(2026, 1, 1), "u1", owner, number, cvv, "01", "20", None))
    return spark.createDataFrame(out, TABLES["payment_attempts"])


def test_payment_screening_reports_first_failure(spark):
    df = payments_df(spark, [
        (1, "Al", "4111111111111112", ""),          # short owner wins over the other failures
        (2, "Ann Lee", "4111 1111 1111 1111", ""),   # valid number, empty CVV
        (3, "     ", "3782-822463-10005", "123"),    # five spaces pass; amex; past expiry ignored
        (4, "Ann Lee", "0", "123"),
        (5, None, None, None),
        (6, "Ann Lee", "5555555555554444", "1234"),
    ])
    got = {r["seq"]: r for r in sc.screen_payments(df).collect()}
    assert got[1]["outcome"] == "Wrong name"
    assert got[2]["outcome"] == "Wrong CVV" and got[2]["last4"] == "1111" and got[2]["brand"] == "visa"
    assert got[3]["outcome"] == "accepted" and got[3]["brand"] == "amex"
    assert got[4]["outcome"] == "Wrong card number" and got[4]["last4"] is None
    assert got[5]["outcome"] == "Wrong name" and got[5]["brand"] == "other" and not got[5]["number_valid"]
    assert got[6]["outcome"] == "accepted" and got[6]["brand"] == "mastercard"


def test_owner_length_counts_utf16_units(spark):
    df = payments_df(spark, [(1, "😀😀a", "4111111111111111", "123"), (2, "éééé", "4111111111111111", "123")])
    got = {r["seq"]: r["outcome"] for r in sc.screen_payments(df).collect()}
    assert got == {1: "accepted", 2: "Wrong name"}


def test_brand_summary_lists_all_brands(spark):
    df = payments_df(spark, [(1, "Ann Lee", "4111111111111111", "123")])
    got = {r["brand"]: (r["attempts"], r["accepted"]) for r in sc.card_brand_summary(sc.screen_payments(df)).collect()}
    assert got == {"visa": (1, 1), "mastercard": (0, 0), "amex": (0, 0), "other": (0, 0)}


def test_billing_zip_rules(spark):
    rows = []
    for seq, zipcode in ((1, "1"), (2, "123456"), (3, "12a45")):
        billing = {"street_address": "1 Road", "city": "Town", "zipcode": zipcode, "email": "a@b"}
        rows.append((seq, datetime(2026, 1, 1), "u1", "Ann", "1", "1", "01", "20", billing))
    df = spark.createDataFrame(rows, TABLES["payment_attempts"])
    got = {r["seq"]: list(r["failed"]) for r in sc.validate_billing(df).collect()}
    assert got == {1: [], 2: ["zipcode"], 3: ["zipcode"]}


def forms_df(spark, rows):
    return spark.createDataFrame([(seq, datetime(2026, 1, 1), "u1", b) for seq, b in rows], TABLES["booking_forms"])


def test_passenger_form_rules(spark):
    ok = booking(p1=("Ann", "Lee", "soon", "Town", "ST", "1", "a@b", "x"), p2=P_BLANK)
    spaces = booking(p1=(" ", "Lee", "soon", "Town", "ST", "1", "a@b", "x"))
    bad = booking(p1=("", "Lee", "", "Town", "ST", "1", "nope", "x"),
                  p2=("", "", "", "", "", "", "NOPE", ""))
    got = {r["seq"]: list(r["failed"]) for r in sc.validate_passengers(forms_df(spark, [(1, ok), (2, spaces), (3, bad)])).collect()}
    assert got[1] == [] and got[2] == []
    assert got[3] == ["passenger_one.first_name", "passenger_one.dob", "passenger_one.email", "passenger_two.email"]


def test_admission_ignores_case_and_honours_account_time(spark):
    attempts = spark.createDataFrame([
        (1, datetime(2026, 1, 1), "c1", "Ann@Example.com", "A", "L"),
        (2, datetime(2026, 1, 2), "c2", "ann@example.com", "A", "L"),
        (3, datetime(2026, 1, 3), "c3", " bob@example.com", "B", "L"),
        (4, datetime(2026, 1, 1), "c4", "old@example.com", "O", "L"),
        (5, datetime(2026, 1, 5), "c5", "old@example.com", "O", "L"),
    ], TABLES["signup_attempts"])
    accounts = spark.createDataFrame([("x1", "OLD@example.com", datetime(2026, 1, 3))], TABLES["accounts"])
    got = {r["seq"]: r["verdict"] for r in sc.admit_signups(attempts, accounts).collect()}
    assert got == {1: "ok", 2: "email_taken", 3: "bad_email", 4: "ok", 5: "email_taken"}


def auth_df(spark, rows):
    return spark.createDataFrame(
        [(seq, datetime(2026, 1, 1, 0, seq // 60, seq % 60), client, action, uid) for seq, client, action, uid in rows],
        TABLES["auth_events"])


def test_gate_uses_latest_earlier_auth_event(spark):
    req = requests_df(spark, [(10, "c1", "https://h.test/room.html?x"), (20, "c1", "https://h.test/confirmation.html?u"),
                              (40, "c1", "https://h.test/room.html"), (60, "c1", "https://h.test/room.html")])
    auth = auth_df(spark, [(30, "c1", "sign_in", "u1"), (50, "c1", "sign_out", None)])
    got = {r["seq"]: (r["signed_in"], r["uid"], r["outcome"]) for r in jr.gate_requests(req, auth).collect()}
    assert got == {10: (False, None, "redirect"), 20: (False, None, "ungated"), 40: (True, "u1", "allow"),
                   60: (False, None, "redirect")}


def test_sessions_end_at_next_auth_event(spark):
    auth = auth_df(spark, [(1, "c1", "sign_out", None), (2, "c1", "sign_in", "u1"), (70, "c1", "sign_in", "u1"),
                           (100, "c1", "sign_out", "u1"), (5, "c2", "sign_in", "u2")])
    got = {r["start_seq"]: (r["end_seq"], r["ended_by"], r["duration_seconds"]) for r in jr.auth_sessions(auth).collect()}
    assert got == {2: (70, "sign_in", 68), 70: (100, "sign_out", 30), 5: (None, None, None)}


def test_funnel_advances_only_in_order(spark):
    pages = ["destination_departure.html", "room.html", "dates.html", "dates.html"]
    req = requests_df(spark, [(i, "c1", f"https://h.test/{p}") for i, p in enumerate(pages, start=1)])
    got = {r["step"]: r["clients"] for r in jr.booking_funnel(req).collect()}
    assert got == {1: 1, 2: 1, 3: 0, 4: 0, 5: 0, 6: 0}


def test_contacts_keep_repeated_empty_texts_and_drop_unknown_senders(spark):
    from berth.plans.intake_jobs import contact_rows

    messages = spark.createDataFrame([
        (1, datetime(2026, 1, 1), "u1", ""), (2, datetime(2026, 1, 1), "u1", ""),
        (3, datetime(2026, 1, 1), "ghost", "hello"), (4, datetime(2026, 1, 1), None, "hi"),
    ], TABLES["contact_messages"])
    accounts = spark.createDataFrame([("u1", "u1@example.com", datetime(2026, 1, 1))], TABLES["accounts"])
    got = sorted((r["seq"], r["message"], r["email"]) for r in contact_rows(messages, accounts).collect())
    assert got == [(1, "", "u1@example.com"), (2, "", "u1@example.com")]
    keys = {r["contact_key"] for r in contact_rows(messages, accounts).collect()}
    assert len(keys) == 2


def test_latest_confirmation_load_wins_and_empty_keys_are_skipped(spark):
    from berth.plans.intake_jobs import confirmation_loads

    req = requests_df(spark, [(5, "c", "https://h.test/confirmation.html?u1"),
                              (9, "c", "https://h.test/confirmation.html?u1"),
                              (7, "c", "https://h.test/confirmation.html?"),
                              (8, "c", "https://h.test/confirmation.html")])
    loads = confirmation_loads(req)
    writes = loads.select(F.col("key").alias("uid"), "seq", F.lit("confirm").alias("kind"),
                          F.lit(None).cast(TABLES["user_writes"]["signup"].dataType).alias("signup"),
                          F.lit(None).cast(TABLES["user_writes"]["booking"].dataType).alias("booking"),
                          F.lit(None).cast(TABLES["user_writes"]["card"].dataType).alias("card"),
                          F.col("number").alias("confirmation_number"))
    state = st.replay_flat(writes.withColumn("ts", F.lit(datetime(2026, 1, 1))))
    rows = state.collect()
    nine = [r["number"] for r in loads.collect() if r["seq"] == 9][0]
    assert sorted(r["seq"] for r in loads.collect()) == [5, 9]
    assert [(r["uid"], r["confirm_seq"], r["confirmation_number"]) for r in rows] == [("u1", 9, nine)]
