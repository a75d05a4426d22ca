-- Tiles added, rewritten, deleted and added back per layer and version.
WITH rows AS (
  SELECT DISTINCT layer, tile_id, version, deleted FROM tile_listing
), classified AS (
  SELECT layer, version,
         CASE WHEN lag(version) OVER w IS NULL THEN 'added'
              WHEN deleted THEN 'deleted'
              WHEN lag(deleted) OVER w THEN 'readded'
              ELSE 'rewritten' END AS kind
  FROM rows WINDOW w AS (PARTITION BY layer, tile_id ORDER BY version)
)
SELECT layer, version,
       CAST(count(*) FILTER (WHERE kind = 'added') AS BIGINT) AS added,
       CAST(count(*) FILTER (WHERE kind = 'rewritten') AS BIGINT) AS rewritten,
       CAST(count(*) FILTER (WHERE kind = 'deleted') AS BIGINT) AS deleted,
       CAST(count(*) FILTER (WHERE kind = 'readded') AS BIGINT) AS readded
FROM classified GROUP BY layer, version
