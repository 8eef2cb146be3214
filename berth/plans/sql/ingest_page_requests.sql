-- Page loads with a well-formed URL, each seq once, split into page and query, with their UTC day.
WITH p AS (
PAGE_REQUESTS_PARSED
)
SELECT seq, ts, client_id, url, CAST(ts AS DATE) AS day, page, q AS query
FROM p WHERE regexp_matches(url, '^https?://[^/?#]+/')
