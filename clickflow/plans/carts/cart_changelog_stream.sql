SELECT delivery_day, customer_id, added_items,
       sum(added_items) OVER so_far::BIGINT AS total_items,
       sum(added_price) OVER so_far AS total_price
FROM (
    SELECT arrived_at::DATE AS delivery_day, customer_id, count(*) AS added_items,
           sum(added_value) AS added_price
    FROM {{parsed_logs}}
    WHERE added IS NOT NULL
    GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY customer_id ORDER BY delivery_day)
