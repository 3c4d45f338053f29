WITH known AS (
    SELECT *, event_time + INTERVAL 1800 SECOND AS alert_time FROM {{customer_events}}
), purchases AS (
    SELECT customer_id, event_time, unnest(purchased) AS product_id FROM known
)
SELECT file_id, line_no, customer_id, added AS product_id, event_type.add_to_cart.price AS price,
       alert_time
FROM known
ANTI JOIN purchases ON purchases.customer_id = known.customer_id
    AND purchases.product_id = known.added
    AND purchases.event_time BETWEEN known.event_time AND known.alert_time
WHERE added IS NOT NULL AND alert_time < (SELECT max(event_time) FROM known)
