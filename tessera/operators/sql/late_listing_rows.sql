-- Changes received after the next catalog version was committed.
WITH rows AS (
  SELECT DISTINCT layer, tile_id, version, received_at FROM tile_listing
), late AS (
  SELECT r.*, c.committed_at
  FROM rows r
  JOIN catalog_versions c ON c.version = r.version
  JOIN catalog_versions n ON n.version = r.version + 1
  WHERE r.received_at > n.committed_at
)
SELECT l.layer, l.tile_id, l.version, l.received_at,
       (epoch_us(l.received_at) - epoch_us(l.committed_at)) / 3600000000.0 AS lateness_hours,
       EXISTS (SELECT 1 FROM rows o WHERE o.layer = l.layer AND o.tile_id = l.tile_id
               AND o.version > l.version AND o.received_at < l.received_at) AS superseded
FROM late l
