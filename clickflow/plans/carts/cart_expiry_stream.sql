WITH adds AS (
    SELECT customer_id, arrived_at, added_value,
           arrived_at > lag(arrived_at) OVER (PARTITION BY customer_id ORDER BY arrived_at)
               + INTERVAL 24 HOUR AS opens
    FROM {{parsed_logs}}
    WHERE added IS NOT NULL
)
SELECT customer_id, min(arrived_at) AS opened_at, max(arrived_at) + INTERVAL 24 HOUR AS expired_at,
       count(*) AS total_items, sum(added_value) AS total_price
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY arrived_at) AS cart_no
    FROM adds
)
GROUP BY customer_id, cart_no
HAVING expired_at < (SELECT max(arrived_at) FROM adds)
