-- The current window rows of the export's last hour.
SELECT * FROM {{windows}} WHERE window_start >= TIMESTAMP '2025-06-08 23:00:00'
