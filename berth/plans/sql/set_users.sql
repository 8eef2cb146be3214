-- User state of the writes before 2026-07-01 plus the sign-up writes from then on.
SELECT * FROM (
STATE_WITH_LATE_SIGNUPS_2026_07_01
)
