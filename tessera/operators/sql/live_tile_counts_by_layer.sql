-- Live and removed tiles of every layer at every catalog version.
WITH rows AS (
  SELECT DISTINCT layer, tile_id, version, deleted FROM tile_listing
), states AS (
  SELECT l.layer, v.version, r.tile_id,
         arg_max(r.deleted, r.version) AS deleted
  FROM map_layers l CROSS JOIN catalog_versions v
  JOIN rows r ON r.layer = l.layer AND r.version <= v.version
  GROUP BY l.layer, v.version, r.tile_id
), counts AS (
  SELECT layer, version, count(*) FILTER (WHERE NOT deleted) AS live_tiles,
         count(*) FILTER (WHERE deleted) AS removed_tiles
  FROM states GROUP BY layer, version
)
SELECT l.layer, v.version,
       CAST(coalesce(c.live_tiles, 0) AS BIGINT) AS live_tiles,
       CAST(coalesce(c.removed_tiles, 0) AS BIGINT) AS removed_tiles
FROM map_layers l CROSS JOIN catalog_versions v
LEFT JOIN counts c ON c.layer = l.layer AND c.version = v.version
