-- User state folded from the writes at or before 2026-06-30 23:59:59.999999 UTC.
SELECT * FROM (
STATE_AT_2026_06_30_END
)
