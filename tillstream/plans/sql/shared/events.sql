-- The event log with plain UTC times. Revenue is null unless the event is a purchase.
SELECT * REPLACE (make_timestamp(epoch_us(event_time)) AS event_time,
                  make_timestamp(epoch_us(ingested_at)) AS ingested_at),
       (price::DECIMAL(28, 2) * quantity)::DECIMAL(38, 2) AS line_value,
       CASE WHEN event_type = 'purchase' THEN line_value END AS revenue
FROM event_log
