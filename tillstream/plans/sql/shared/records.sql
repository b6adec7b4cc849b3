-- Broker records with plain UTC times. The body is null unless the payload is one JSON object.
SELECT topic, partition_id, record_offset, make_timestamp(epoch_us(appended_at)) AS appended_at,
       payload, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS body
FROM (SELECT *, TRY_CAST(TRY(decode(payload)) AS JSON) AS parsed FROM topic_records)
