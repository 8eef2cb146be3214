-- Each room price text the room page showed, when, and whether it is the list price.
WITH o AS (
EXTRACT_OFFERS_STATEMENT
), s AS (
  SELECT replace(o.room_type, '%20', ' ') AS room_type, o.room_price, o.page_id, p.fetched_at
  FROM o JOIN catalog_pages p USING (page_id) WHERE o.kind = 'room'
)
SELECT room_type, room_price, CAST(count(DISTINCT page_id) AS BIGINT) AS snapshots,
  min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
  EXISTS (SELECT 1 FROM rooms r WHERE r.room_type = s.room_type AND r.room_price = s.room_price) AS is_list
FROM s GROUP BY room_type, room_price
