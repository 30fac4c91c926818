-- DeviceReadings entities, latest per key, typed by each property's declared type.
WITH e AS (
  SELECT partition_key, row_key, props FROM entities WHERE table_name = 'DeviceReadings'
  QUALIFY row_number() OVER (PARTITION BY partition_key, row_key ORDER BY timestamp DESC) = 1
)
SELECT partition_key, row_key,
       CASE WHEN props['DeviceId'].type = 'Edm.Guid'
                 AND regexp_full_match(lower(trim(props['DeviceId'].value)),
                     '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
            THEN lower(trim(props['DeviceId'].value))
            WHEN props['DeviceId'].type IS NULL OR props['DeviceId'].type = 'Edm.String'
            THEN props['DeviceId'].value END AS device_id,
       CASE WHEN props['Reading'].type = 'Edm.Double'
                 AND isfinite(TRY_CAST(trim(props['Reading'].value) AS DOUBLE))
            THEN TRY_CAST(trim(props['Reading'].value) AS DOUBLE) END AS reading,
       CASE WHEN props['Counter'].type IN ('Edm.Int64', 'Edm.Int32')
                 AND regexp_full_match(trim(props['Counter'].value), '[+-]?\d+')
            THEN TRY_CAST(trim(props['Counter'].value) AS BIGINT) END AS counter,
       CASE WHEN props['Healthy'].type = 'Edm.Boolean' THEN
            CASE lower(trim(props['Healthy'].value)) WHEN 'true' THEN true
                 WHEN 'false' THEN false END END AS healthy,
       CASE WHEN props['ReadAt'].type = 'Edm.DateTime'
            THEN TRY_CAST(TRY_CAST(trim(props['ReadAt'].value) AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
                          AS TIMESTAMP) END AS read_at,
       CASE WHEN props['Note'].type IS NULL OR props['Note'].type = 'Edm.String'
            THEN props['Note'].value END AS note
FROM e
