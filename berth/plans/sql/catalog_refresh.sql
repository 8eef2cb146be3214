-- Cards on the newest snapshot of each catalog page against the stored catalog.
WITH pages AS (
  SELECT page_id, fetched_at, CASE regexp_extract(regexp_extract(url, '^[^?#]*', 0), '[^/]*$', 0)
    WHEN 'destination_departure.html' THEN 'destination' WHEN 'dates.html' THEN 'sailing' WHEN 'room.html' THEN 'room' END AS kind
  FROM catalog_pages
), newest AS (
  SELECT kind, arg_max(page_id, (fetched_at, page_id)) AS page_id FROM pages WHERE kind IS NOT NULL GROUP BY kind
), offers AS (
EXTRACT_OFFERS_STATEMENT
), named AS (
  SELECT o.*, CASE o.kind WHEN 'destination' THEN destination WHEN 'sailing' THEN start_date || ' to ' || end_date ELSE replace(room_type, '%20', ' ') END AS name
  FROM offers o JOIN newest n ON n.page_id = o.page_id
), cards AS (
  SELECT * FROM named WHERE name <> '' QUALIFY row_number() OVER (PARTITION BY kind, name ORDER BY position) = 1
), stored AS (
  SELECT 'destination' AS kind, destination AS name, label, port, NULL AS room_price FROM destinations
  UNION ALL SELECT 'sailing', start_date || ' to ' || end_date, NULL, NULL, NULL FROM sailings
  UNION ALL SELECT 'room', replace(room_type, '%20', ' '), NULL, NULL, room_price FROM rooms
)
SELECT coalesce(c.kind, s.kind) AS kind, coalesce(c.name, s.name) AS name, c.position,
  CASE WHEN c.kind IS NULL THEN s.label ELSE c.label END AS label, CASE WHEN c.kind IS NULL THEN s.port ELSE c.port END AS port,
  CASE WHEN c.kind IS NULL THEN s.room_price ELSE c.room_price END AS room_price,
  CASE WHEN c.kind IS NULL THEN 'gone' WHEN s.kind IS NULL THEN 'new'
    WHEN (c.label, c.port, c.room_price) IS DISTINCT FROM (s.label, s.port, s.room_price) THEN 'changed' ELSE 'same' END AS status
FROM cards c FULL JOIN (SELECT * FROM stored WHERE kind IN (SELECT kind FROM newest)) s ON s.kind = c.kind AND s.name = c.name
