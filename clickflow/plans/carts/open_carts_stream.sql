WITH known AS {{customer_events}}, purchases AS (
    SELECT customer_id, place, unnest(purchased) AS product_id FROM known
)
SELECT customer_id, added AS product_id, count(*) AS open_items, sum(added_value) AS open_price,
       min(event_time) AS open_since
FROM known
ANTI JOIN purchases ON purchases.customer_id = known.customer_id
    AND purchases.product_id = known.added AND purchases.place > known.place
WHERE added IS NOT NULL
GROUP BY ALL
