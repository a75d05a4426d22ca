-- Stored blobs that no listing row references.
SELECT data_handle, CAST(max(octet_length(payload)) AS INTEGER) AS payload_bytes,
       min(uploaded_at) AS uploaded_at
FROM tile_payloads
WHERE data_handle NOT IN (SELECT data_handle FROM tile_listing WHERE data_handle IS NOT NULL)
GROUP BY data_handle
