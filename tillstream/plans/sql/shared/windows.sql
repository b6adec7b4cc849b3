-- The current rows of the four window tables.
SELECT * FROM {{window_writes}}
QUALIFY row_number() OVER (PARTITION BY table_name, window_start, group_value
                           ORDER BY updated_at DESC) = 1
