WITH buyers AS (
    SELECT customer_id, max(event_time) AS last_purchase,
           count(DISTINCT (file_id, line_no)) AS purchases,
           coalesce(sum(line_value), 0)::DECIMAL(38, 2) AS spend
    FROM {{purchase_elements}}
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER ())::INTEGER
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER ())::INTEGER
           AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INTEGER AS spend_score
FROM buyers
