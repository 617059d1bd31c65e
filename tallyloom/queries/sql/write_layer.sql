-- The raw transactions, flat and otherwise unchanged.
SELECT
    * EXCLUDE (location, metadata),
    location.province AS location_province, location.city AS location_city,
    location.coordinates AS location_coordinates, metadata.device_id AS metadata_device_id,
    metadata.session_id AS metadata_session_id, metadata.retry_flag AS metadata_retry_flag
FROM raw_transactions
