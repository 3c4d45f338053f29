WITH waits(wait_seconds) AS (VALUES (60), (300), (1800), (3600), (86400)),
events AS {{customer_events}},
bought AS (SELECT customer_id, event_time, unnest(purchased) AS product_id FROM events),
delays AS (
    SELECT min(epoch(bought.event_time) - epoch(adds.event_time)) AS delay,
           epoch((SELECT max(event_time) FROM events)) - epoch(min(adds.event_time)) AS waited
    FROM events adds
    LEFT JOIN bought
        ON bought.customer_id = adds.customer_id AND product_id = added
           AND bought.event_time >= adds.event_time
    WHERE added IS NOT NULL
    GROUP BY file_id, line_no
)
SELECT *, needless_alerts / nullif(alerts, 0) AS needless_share
FROM (
    SELECT wait_seconds,
           (SELECT count(*) FROM delays WHERE least(waited, delay) > wait_seconds) AS alerts,
           (SELECT count(*) FROM delays WHERE delay > wait_seconds) AS needless_alerts
    FROM waits
)
