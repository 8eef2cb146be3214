-- Typed selections of the dates, room and passenger page loads.
WITH p AS (
PAGE_REQUESTS_PARSED
), t AS (SELECT *, string_split(q, '&') AS tok FROM p WHERE page IN ('dates.html', 'room.html', 'passenger.html'))
SELECT seq, client_id, ts, page,
  CASE WHEN page = 'dates.html' THEN q ELSE tok[1] END AS destination,
  CASE WHEN page <> 'dates.html' AND regexp_full_match(tok[2], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
       THEN CAST(try_strptime(tok[2], '%m/%d/%Y') AS DATE) END AS start_date,
  CASE WHEN page <> 'dates.html' AND regexp_full_match(tok[3], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
       THEN CAST(try_strptime(tok[3], '%m/%d/%Y') AS DATE) END AS end_date,
  CASE WHEN page <> 'dates.html' THEN replace(tok[4], '%20', ' ') END AS room_type,
  CASE WHEN page <> 'dates.html' AND regexp_full_match(tok[5], '\$[0-9]+(\.[0-9]{1,2})?')
       THEN TRY_CAST(substr(tok[5], 2) AS DECIMAL(10,2)) END AS room_price,
  page = 'passenger.html' AND coalesce(len(tok) >= 5, false) AS complete
FROM t
