-- Gate outcome of each request from the browser's latest auth event below its seq.
WITH r AS (
PAGE_REQUESTS_PARSED
), a AS (SELECT DISTINCT seq, client_id, action, uid FROM auth_events)
SELECT r.seq, r.client_id, r.ts, r.page,
  coalesce(a.action = 'sign_in', false) AS signed_in,
  CASE WHEN a.action = 'sign_in' THEN a.uid END AS uid,
  CASE WHEN r.page NOT IN ('index.html', 'destination_departure.html', 'dates.html', 'room.html',
                           'passenger.html', 'payment.html') THEN 'ungated'
       WHEN a.action = 'sign_in' THEN 'allow' ELSE 'redirect' END AS outcome
FROM r ASOF LEFT JOIN a ON r.client_id = a.client_id AND r.seq > a.seq
