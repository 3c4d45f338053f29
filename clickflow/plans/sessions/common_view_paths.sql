WITH steps AS (
    SELECT customer_id, session_no, place, viewed
    FROM {{session_events}}
    WHERE viewed IS NOT NULL
    QUALIFY viewed IS DISTINCT FROM
        lag(viewed) OVER (PARTITION BY customer_id, session_no ORDER BY place)
), paths AS (
    SELECT customer_id, session_no, viewed AS first_product,
           lead(viewed, 1) OVER same_session AS second_product,
           lead(viewed, 2) OVER same_session AS third_product
    FROM steps
    WINDOW same_session AS (PARTITION BY customer_id, session_no ORDER BY place)
)
SELECT first_product, second_product, third_product,
       count(DISTINCT (customer_id, session_no)) AS sessions, count(*) AS occurrences
FROM paths
WHERE third_product IS NOT NULL
GROUP BY ALL
HAVING sessions >= 3
