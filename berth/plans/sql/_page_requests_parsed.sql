-- Page loads, each seq once, with the page (last path segment before '?' or '#') and the query.
  SELECT seq, ts, client_id, url,
    regexp_extract(regexp_extract(url, '^[^?#]*', 0), '[^/]*$', 0) AS page,
    CASE WHEN strpos(url, '?') > 0 THEN split_part(substr(url, strpos(url, '?') + 1), '#', 1) END AS q
  FROM (SELECT DISTINCT seq, ts, client_id, url FROM page_requests)
