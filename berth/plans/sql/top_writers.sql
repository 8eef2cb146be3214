-- The ten uids with the most valid writes.
WITH v AS (
VALID_WRITES
), c AS (SELECT uid, count(*) AS writes FROM v GROUP BY uid)
SELECT CAST(row_number() OVER (ORDER BY writes DESC, uid ASC) AS INT) AS rank, uid, CAST(writes AS BIGINT) AS writes
FROM c ORDER BY writes DESC, uid ASC LIMIT 10
