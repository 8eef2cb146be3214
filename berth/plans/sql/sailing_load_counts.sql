-- Travellers booked and selections still open per sailing; the forecast itself is an estimate.
WITH m AS (
PASSENGER_MANIFEST_STATEMENT
), b AS (
REPLAY_USER_STATE
), d AS (
DECODE_SELECTIONS_STATEMENT
), r AS (
PAGE_REQUESTS_PARSED
), o AS (
  SELECT client_id, arg_max(complete, seq) AS complete, max(seq) AS seq,
    arg_max({'s': start_date, 'e': end_date}, seq) AS days
  FROM d WHERE page = 'passenger.html' GROUP BY client_id
), w AS (
  SELECT days.s AS s, days.e AS e FROM o
  WHERE complete AND NOT EXISTS (SELECT 1 FROM r WHERE r.client_id = o.client_id AND r.page = 'payment.html' AND r.seq > o.seq)
), t AS (
  SELECT sailing_id, start_date AS sd, end_date AS ed, CAST(strptime(start_date, '%m/%d/%Y') AS DATE) AS s,
    CAST(strptime(end_date, '%m/%d/%Y') AS DATE) AS e FROM sailings
)
SELECT sailing_id, s AS start_date,
  (SELECT count(*) FROM m JOIN b USING (uid) WHERE b.booking_start_date = t.sd AND b.booking_end_date = t.ed) AS booked,
  CASE WHEN s > (SELECT CAST(max(ts) AS DATE) FROM page_requests)
       THEN (SELECT count(*) FROM w WHERE w.s = t.s AND w.e = t.e) ELSE 0 END AS open_selections
FROM t
