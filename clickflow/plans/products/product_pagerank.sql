WITH RECURSIVE views AS (
    SELECT viewed, lead(viewed) OVER later AS next_viewed,
           lead(event_time) OVER later <= event_time + INTERVAL 300 SECOND AS in_time
    FROM {{customer_events}}
    WHERE viewed IS NOT NULL
    WINDOW later AS (PARTITION BY customer_id ORDER BY place)
), moves AS (
    SELECT viewed, next_viewed, count(*) AS times
    FROM views
    WHERE in_time AND viewed <> next_viewed
    GROUP BY ALL
), products AS (
    SELECT product_id, count(*) OVER () AS n,
           coalesce((SELECT sum(times) FROM moves WHERE next_viewed = product_id), 0)::BIGINT
               AS moves_in,
           coalesce((SELECT sum(times) FROM moves WHERE viewed = product_id), 0)::BIGINT
               AS moves_out
    FROM (SELECT DISTINCT viewed AS product_id FROM views)
), scores AS (
    SELECT 0 AS step, *, 1 / n AS score FROM products
    UNION ALL
    SELECT step + 1, product_id, n, moves_in, moves_out,
           0.15 / n + 0.85 * (coalesce(received, 0)
                              + coalesce(sum(score) FILTER (moves_out = 0) OVER (), 0) / n)
    FROM scores
    LEFT JOIN (
        SELECT next_viewed AS product_id, sum(score * times / moves_out) AS received
        FROM scores JOIN moves ON viewed = scores.product_id
        GROUP BY next_viewed
    ) USING (product_id)
    WHERE step < 20
)
SELECT product_id, moves_in, moves_out, score FROM scores WHERE step = 20
