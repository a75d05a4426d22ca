-- Data quality of the raw listing per layer.
WITH raw AS (
  SELECT layer, count(*) AS rows FROM tile_listing GROUP BY layer
), d AS (
  SELECT DISTINCT layer, tile_id, version, data_handle, deleted, checksum, received_at FROM tile_listing
), per_layer AS (
  SELECT d.layer, count(*) AS distinct_rows,
         count(*) FILTER (WHERE n.committed_at IS NOT NULL AND d.received_at > n.committed_at) AS late_rows,
         count(*) FILTER (WHERE NOT d.deleted AND d.checksum IS NULL) AS null_checksums,
         count(*) FILTER (WHERE (d.data_handle IS NULL AND NOT d.deleted)
                             OR (d.data_handle IS NOT NULL AND d.deleted)) AS handle_conflicts
  FROM d LEFT JOIN catalog_versions n ON n.version = d.version + 1
  GROUP BY d.layer
), reused AS (
  SELECT data_handle FROM (SELECT DISTINCT data_handle, layer, tile_id, version FROM d
                           WHERE data_handle IS NOT NULL)
  GROUP BY data_handle HAVING count(*) >= 2
), reused_per_layer AS (
  SELECT layer, count(*) AS reused_handles FROM (
    SELECT DISTINCT d.layer, d.data_handle FROM d JOIN reused USING (data_handle))
  GROUP BY layer
)
SELECT r.layer, CAST(r.rows AS BIGINT) AS rows, CAST(p.distinct_rows AS BIGINT) AS distinct_rows,
       CAST(r.rows - p.distinct_rows AS BIGINT) AS repeated_rows, CAST(p.late_rows AS BIGINT) AS late_rows,
       CAST(p.null_checksums AS BIGINT) AS null_checksums,
       CAST(p.handle_conflicts AS BIGINT) AS handle_conflicts,
       CAST(coalesce(u.reused_handles, 0) AS BIGINT) AS reused_handles
FROM raw r JOIN per_layer p USING (layer) LEFT JOIN reused_per_layer u USING (layer)
