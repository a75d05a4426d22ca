-- Tiles of 'road-topology' added, removed or rewritten between versions 3 and 4.
WITH rows AS (
  SELECT DISTINCT tile_id, version, data_handle, deleted
  FROM tile_listing WHERE layer = 'road-topology'
), a AS (
  SELECT tile_id, CASE WHEN NOT arg_max(deleted, version) THEN arg_max(data_handle, version) END AS h
  FROM rows WHERE version <= 3 GROUP BY tile_id
), b AS (
  SELECT tile_id, CASE WHEN NOT arg_max(deleted, version) THEN arg_max(data_handle, version) END AS h
  FROM rows WHERE version <= 4 GROUP BY tile_id
)
SELECT coalesce(a.tile_id, b.tile_id) AS tile_id,
       CASE WHEN a.h IS NULL THEN 'added' WHEN b.h IS NULL THEN 'removed' ELSE 'rewritten' END AS change,
       a.h AS handle_a, b.h AS handle_b
FROM a FULL JOIN b ON a.tile_id = b.tile_id
WHERE (a.h IS NOT NULL OR b.h IS NOT NULL) AND a.h IS DISTINCT FROM b.h
