-- Users whose group seqs differ between the states before 2026-05-01 and before 2026-09-01.
WITH a AS (
STATE_BEFORE_2026_05_01
), b AS (
STATE_BEFORE_2026_09_01
), j AS (
  SELECT b.uid, a.uid IS NULL AS is_new,
    list_filter([
      CASE WHEN b.signup_seq IS DISTINCT FROM a.signup_seq THEN 'signup' END,
      CASE WHEN b.booking_seq IS DISTINCT FROM a.booking_seq THEN 'booking' END,
      CASE WHEN b.card_seq IS DISTINCT FROM a.card_seq THEN 'card' END,
      CASE WHEN b.confirm_seq IS DISTINCT FROM a.confirm_seq THEN 'confirm' END
    ], lambda x: x IS NOT NULL) AS groups
  FROM b LEFT JOIN a ON a.uid = b.uid
)
SELECT uid, CASE WHEN is_new THEN 'new' ELSE 'changed' END AS change, groups FROM j WHERE len(groups) > 0
