WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY viewed) AS viewers
    FROM (SELECT DISTINCT viewed, customer_id FROM {{parsed_logs}})
    WHERE viewed IS NOT NULL AND customer_id IS NOT NULL
    QUALIFY viewers >= 5
)
SELECT a.viewed AS product_a, b.viewed AS product_b, count(*) AS shared_viewers,
       count(*) / (a.viewers + b.viewers - count(*)) AS similarity
FROM audiences AS a JOIN audiences AS b USING (customer_id)
WHERE a.viewed < b.viewed
GROUP BY a.viewed, b.viewed, a.viewers, b.viewers
HAVING similarity >= 0.5
