-- DeviceReadings entities of partition 'alarm', each row key once (latest timestamp).
SELECT partition_key, row_key, timestamp, CAST(cardinality(props) AS INTEGER) AS property_count
FROM entities WHERE table_name = 'DeviceReadings' AND partition_key = 'alarm'
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY timestamp DESC) = 1
