-- The first storable record of each event id.
SELECT * FROM {{validated}}
WHERE reasons = ''
QUALIFY row_number() OVER (PARTITION BY lower(event_id)
                           ORDER BY appended_at, topic, partition_id, record_offset) = 1
