-- Funnel depth per browser by walking its funnel-page loads one by one in seq order.
WITH RECURSIVE r AS (
PAGE_REQUESTS_PARSED
), steps AS (
  SELECT * FROM (VALUES (1, 'destination_departure.html'), (2, 'dates.html'), (3, 'room.html'),
                        (4, 'passenger.html'), (5, 'payment.html'), (6, 'confirmation.html')) s(step, page)
), o AS (
  SELECT r.client_id, s.step, row_number() OVER (PARTITION BY r.client_id ORDER BY r.seq) AS n
  FROM r JOIN steps s ON s.page = r.page
), walk AS (
  SELECT client_id, 0 AS n, 0 AS depth FROM o GROUP BY client_id
  UNION ALL
  SELECT w.client_id, o.n, CASE WHEN o.step = w.depth + 1 THEN w.depth + 1 ELSE w.depth END
  FROM walk w JOIN o ON o.client_id = w.client_id AND o.n = w.n + 1
), d AS (SELECT client_id, max(depth) AS depth FROM walk GROUP BY client_id)
SELECT s.step, s.page, CAST(count(d.client_id) AS BIGINT) AS clients
FROM steps s LEFT JOIN d ON d.depth >= s.step
GROUP BY s.step, s.page
