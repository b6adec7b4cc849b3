WITH RECURSIVE visits AS (SELECT DISTINCT session_id, customer_id FROM event_log),
labels (customer_id, group_id) USING KEY (customer_id) AS (
    SELECT DISTINCT customer_id, customer_id FROM visits
    UNION
    SELECT v.customer_id, min(s.group_id)
    FROM (SELECT session_id, min(group_id) AS group_id
          FROM labels JOIN visits USING (customer_id) GROUP BY ALL) s
    JOIN visits v USING (session_id)
    JOIN recurring.labels known ON known.customer_id = v.customer_id
    WHERE s.group_id < known.group_id
    GROUP BY ALL)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM labels
