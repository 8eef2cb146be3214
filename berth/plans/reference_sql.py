"""DuckDB statements that state what some jobs return, used to test them.

Each ``sql/<name>.sql`` file is written against views named after the raw
tables.  A statement may include a shared piece by writing its name in
capitals where a subquery goes: ``REPLAY_USER_STATE`` (the current state),
``VALID_WRITES`` (valid writes, each seq once), ``PAGE_REQUESTS_PARSED``
(page loads with page and query, each seq once).  Shared pieces whose file
name starts with '_' are not statements of their own.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


INCLUDES = {
    "NAMED_TRAVELLERS": "_named_travellers",
    "REPLAY_USER_STATE": "replay_user_state",
    "VALID_WRITES": "_valid_writes",
    "PAGE_REQUESTS_PARSED": "_page_requests_parsed",
    "SCREEN_PAYMENTS_STATEMENT": "screen_payments",
    "AUTH_SESSIONS_STATEMENT": "auth_sessions",
    "BOOKING_HISTORY_STATEMENT": "booking_history",
    "PASSENGER_MANIFEST_STATEMENT": "passenger_manifest",
    "VALIDATE_PASSENGERS_STATEMENT": "validate_passengers",
    "ADMIT_SIGNUPS_STATEMENT": "admit_signups",
    "GATE_REQUESTS_STATEMENT": "gate_requests",
    "DECODE_SELECTIONS_STATEMENT": "decode_selections",
    "EXTRACT_OFFERS_STATEMENT": "extract_offers",
}


# Current state over a slice of the write log: token -> the rows it folds.
STATE_SLICES = {
    "STATE_BEFORE_2026_05_01": "SELECT * FROM user_writes WHERE ts < TIMESTAMPTZ '2026-05-01 00:00:00+00'",
    "STATE_BEFORE_2026_09_01": "SELECT * FROM user_writes WHERE ts < TIMESTAMPTZ '2026-09-01 00:00:00+00'",
    "STATE_AT_2026_06_30_END": "SELECT * FROM user_writes WHERE ts <= TIMESTAMPTZ '2026-06-30 23:59:59.999999+00'",
    "STATE_WITH_LATE_SIGNUPS_2026_07_01": (
        "SELECT * FROM user_writes WHERE ts < TIMESTAMPTZ '2026-07-01 00:00:00+00' "
        "OR (ts >= TIMESTAMPTZ '2026-07-01 00:00:00+00' AND kind = 'signup')"
    ),
    "STATE_OF_REPAIRED_WRITES": (
        "SELECT w.* REPLACE (coalesce(k.account, w.uid) AS uid) FROM user_writes w LEFT JOIN ("
        "SELECT u.uid AS damaged, arg_max(a.uid, length(a.uid)) AS account FROM (SELECT DISTINCT uid FROM user_writes) u "
        "JOIN accounts a ON a.uid <> '' AND starts_with(u.uid, a.uid) AND substr(u.uid, length(a.uid) + 1, 1) IN ('&', '#', '%', ' ') "
        "WHERE NOT EXISTS (SELECT 1 FROM accounts x WHERE x.uid = u.uid) GROUP BY u.uid) k ON k.damaged = w.uid"
    ),
}


def load_sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    for token, rows in STATE_SLICES.items():
        if token in text:
            state = load_sql("replay_user_state").replace("FROM user_writes", f"FROM ({rows})")
            text = text.replace(token, state)
    for _ in range(3):
        for token, piece in INCLUDES.items():
            if token in text:
                text = text.replace(token, (SQL_DIR / f"{piece}.sql").read_text())
    return text


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
