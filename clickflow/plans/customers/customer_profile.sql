WITH listed AS (
    SELECT customer_id, min(customer_name) AS customer_name
    FROM customer_names
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
), activity AS (
    SELECT customer_id AS log_id, count(*) AS log_events, max(event_time) AS last_seen,
           count(added) AS cart_items
    FROM {{parsed_logs}}
    GROUP BY ALL
)
SELECT customer_id, customer_name, coalesce(log_events, 0) AS log_events, last_seen,
       coalesce(cart_items, 0) AS cart_items, coalesce(transaction_count, 0) AS transaction_count,
       coalesce(total_amount, 0) AS total_amount
FROM listed
LEFT JOIN {{customer_sales}} USING (customer_id)
LEFT JOIN activity ON log_id = customer_id || '_CId'
