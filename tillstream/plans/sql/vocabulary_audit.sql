SELECT field_name, field_value, event_count, first_seen,
       (SELECT min(known_value) FROM known_values k
        WHERE k.field_name = u.field_name
          AND lower(trim(known_value, ' ')) = lower(trim(field_value, ' '))) AS likely_value
FROM (SELECT field_name, field_value, count(*) AS event_count, min(event_time) AS first_seen
      FROM (UNPIVOT {{events}} ON event_type, category, country, device, payment_method
            INTO NAME field_name VALUE field_value)
      GROUP BY ALL) u
WHERE NOT EXISTS (SELECT 1 FROM known_values k
                  WHERE k.field_name = u.field_name AND known_value = field_value)
