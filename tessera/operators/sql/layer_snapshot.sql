-- Live tiles of layer 'road-topology' as of catalog version 4.
WITH rows AS (
  SELECT DISTINCT tile_id, version, data_handle, deleted
  FROM tile_listing WHERE layer = 'road-topology' AND version <= 4
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY tile_id ORDER BY version DESC) AS rn FROM rows
)
SELECT tile_id, version, data_handle FROM ranked WHERE rn = 1 AND NOT deleted
