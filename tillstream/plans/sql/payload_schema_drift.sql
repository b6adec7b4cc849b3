SELECT field_name,
       CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer'
                 WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'number'
                 ELSE lower(kind) END AS json_kind,
       count(*) AS record_count, min(appended_at) AS first_seen, max(appended_at) AS last_seen,
       field_name IN ('event_id', 'event_type', 'customer_id', 'session_id', 'product_id',
                      'category', 'price', 'quantity', 'country', 'device', 'payment_method',
                      'timestamp') AS is_declared
FROM (SELECT * FROM (
          SELECT topic, partition_id, record_offset, appended_at,
                 unnest(json_keys(body)) AS field_name, unnest(json_type(body, '$.*')) AS kind,
                 generate_subscripts(json_keys(body), 1) AS place
          FROM {{records}})
      QUALIFY place = max(place) OVER (PARTITION BY topic, partition_id, record_offset, field_name))
GROUP BY ALL
