-- Commit times, days since the parent and on-time and late changes per catalog version.
WITH rows AS (
  SELECT DISTINCT layer, tile_id, version, received_at FROM tile_listing
), per_version AS (
  SELECT r.version, count(*) AS changes,
         count(*) FILTER (WHERE n.committed_at IS NULL OR r.received_at <= n.committed_at) AS on_time,
         max(r.received_at) AS last_received_at
  FROM rows r LEFT JOIN catalog_versions n ON n.version = r.version + 1
  GROUP BY r.version
)
SELECT v.version, v.committed_at, v.processing,
       (epoch_us(v.committed_at) - epoch_us(p.committed_at)) / 86400000000.0 AS days_since_parent,
       CAST(coalesce(pv.changes, 0) AS BIGINT) AS changes,
       CAST(coalesce(pv.on_time, 0) AS BIGINT) AS on_time,
       CAST(coalesce(pv.changes, 0) - coalesce(pv.on_time, 0) AS BIGINT) AS late,
       pv.last_received_at
FROM catalog_versions v
LEFT JOIN catalog_versions p ON p.version = v.parent_version
LEFT JOIN per_version pv ON pv.version = v.version
