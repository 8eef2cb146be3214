"""Account linkage, room allocation, audiences, the catalog store and one-line exports against plain computations on made-up rows."""

import json
import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from berth.operators import audiences, linkage, rooms, travellers
from berth.operators.journeys import FUNNEL_PAGES
from berth.plans import intake_jobs
from berth.sources import SnapshotStore
from berth.sources.export import read_export


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_misspelled_accounts_are_linked(spark):
    """Made-up people: a very common name, and random misspellings of names and mailboxes."""
    dice = random.Random(5)

    def misspell(text, times):
        for _ in range(times):
            at = dice.randrange(len(text) + 1)
            text = dice.choice([text[:at] + text[at + 1 :], text[:at] + dice.choice("xyé") + text[at:], text[:at] + "q" + text[at + 1 :]])
        return text

    people = [(f"c{i}", "anna berg", f"anna{i * 7}") for i in range(60)] + [("s1", "bo li", ""), ("s2", "bo li", "a"), ("s3", "bo li", "ab"), ("s4", "bo lé", "abc")]
    for i in range(60):
        name, mailbox = dice.choice(["anna berg", "åsa öst", "jo"]), dice.choice(["sea.lover", "captain77", "x1"])
        people += [(f"m{i}", misspell(name, dice.randrange(3)), misspell(mailbox, dice.randrange(4)))]
    want = set()
    for a, b in combinations(sorted(people), 2):
        name, mailbox = edits(a[1], b[1]), edits(a[2], b[2])
        if name <= 1 and mailbox <= 2:
            want.add((a[0], b[0], name, mailbox))
    for common in (linkage.COMMON, 20, 0):
        found = linkage.duplicate_accounts(spark.createDataFrame(people, "uid string, name string, mailbox string"), common).collect()
        assert len(want) > 50 and len(found) == len(want) and set(map(tuple, found)) == want


@pytest.mark.parametrize("places", [1, 3])
def test_rooms_go_first_come_first_served(spark, places):
    dice = random.Random(places)
    prices = {0: "$399.99", 1: "$499.99", 2: "$599.99", 3: "$399.99", 4: "junk"}
    bookings = [(f"u{seq}", seq, dice.choice(["Cuba", "Hawaii"]), dice.choice([0, 0, 1]), dice.choice(list(prices))) for seq in dice.sample(range(1000), 150)]
    price = {room: float(text[1:]) for room, text in prices.items() if text != "junk"}
    given, want = Counter(), {}
    for uid, _, destination, sailing, own in sorted(bookings, key=lambda booking: booking[1]):
        if own in price:
            wishes = [own] + [room for room in sorted(price, key=lambda room: (price[room], room)) if room != own and price[room] >= price[own]]
            want[uid] = next((room for room in wishes if given[destination, sailing, room] < places), None)
            given[destination, sailing, want[uid]] += want[uid] is not None
    table = spark.createDataFrame(bookings, "uid string, booking_seq long, destination string, sailing_id int, room_id int")
    got = rooms.allocate_rooms(table, spark.createDataFrame(list(prices.items()), "room_id int, room_price string"), places).collect()
    assert {row["uid"]: row["room_id"] for row in got} == want and None in want.values()


def test_audiences_of_any_range_of_days(spark):
    dice = random.Random(3)
    start = datetime(2026, 3, 1, 12)
    loads = [(start + timedelta(days=dice.randrange(5)), f"https://site.test/{dice.choice(FUNNEL_PAGES[:4])}?x", f"b{dice.randrange(300)}") for _ in range(2000)]
    daily = audiences.daily_audiences(spark.createDataFrame(loads * 2, "ts timestamp, url string, client_id string"))
    got = audiences.audience_overlaps(daily.filter("day >= '2026-03-02' AND day < '2026-03-04'"), F.lit("range")).collect()
    seen = {page: {client for ts, url, client in loads if page in url and 2 <= ts.day < 4} for page in FUNNEL_PAGES}
    assert {(r["page"], r["other_page"]): (r["both"], r["only_page"]) for r in got} == {
        (a, b): (len(seen[a] & seen[b]), len(seen[a] - seen[b])) for a in FUNNEL_PAGES for b in FUNNEL_PAGES if a != b}


def test_overlap_buckets_lose_no_pair(spark):
    dice = random.Random(8)
    people = []
    for i in range(120):
        start = date(2026, 3, 1) + timedelta(days=dice.randrange(40))
        people.append((f"u{i % 50}", i, dice.choice("ab"), "x", dice.choice(["1", None, ""]), start, start + timedelta(days=dice.randrange(25))))
    got = travellers.double_booked(spark.createDataFrame(people, "uid string, slot int, first string, last string, dob string, start_date date, end_date date")).collect()
    want = sorted((*sorted([(a[0], a[1]), (b[0], b[1])]), a[4] == b[4] == "1") for a, b in combinations(people, 2)
                  if a[0] != b[0] and a[2] == b[2] and a[5] < b[6] and b[5] < a[6])
    assert sorted(((r["uid_a"], r["slot_a"]), (r["uid_b"], r["slot_b"]), r["same_dob"]) for r in got) == want


def test_tables_switch_version_together(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    old = {name: spark.range(n) for n, name in enumerate(["rooms", "sailings"], 1)}
    store.commit_tables(old, "old")
    broken = spark.range(9).select(F.raise_error(F.lit("stopped")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        store.commit_tables({"rooms": spark.range(7), "sailings": broken}, "new")
    version, path, _ = store.latest()
    assert version == 1 and [store.read(f"{path}/{name}").count() for name in old] == [1, 2]


def test_an_export_may_be_cut_anywhere(spark, tmp_path):
    """A made-up export full of brackets, quotes, backslashes and line breaks inside texts, read in pieces of about a kilobyte."""
    texts = ['}{"}', '\\"}]', "a\nb\\", "[[[", '"', "", "é}漢", "\\\\}", "x" * 3000 + "}"]
    users = {f"u{i}}}": {"firstName": texts[i % 9], "lastName": texts[i * 5 % 9], "cardInfo": {"owner": "}"}, "unknown": [{"a": "]"}]} for i in range(60)}
    users |= {"confirmationNumber": 5, "list": [1, {"a": "}"}], "nothing": None, "text": "}}"}
    contacts = {str(i): {"messgae": texts[i % 9] + str(i), "email": "a@site.test"} for i in range(40)}
    (tmp_path / "export.json").write_text(json.dumps({"version": 3, "Users": users, "empty": {}, "contacts": contacts}, ensure_ascii=False))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    try:
        got = read_export(spark, str(tmp_path)).select("collection", "key", F.to_json("node").alias("node")).collect()
        restored = intake_jobs.restore_database_export(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert len(got) == len(users) + len(contacts)
    found = {(r["collection"], r["key"]): r["node"] and json.loads(r["node"]) for r in got}
    assert found == {("Users", key): node for key, node in users.items()} | {("contacts", key): node for key, node in contacts.items()}
    named = {r["key"]: r["first_name"] for r in restored if r["collection"] == "Users"}
    assert named == {key: node["firstName"] for key, node in users.items() if isinstance(node, dict)}
    assert {r["key"]: r["message"] for r in restored if r["collection"] == "contacts"} == {key: node["messgae"] for key, node in contacts.items()}
