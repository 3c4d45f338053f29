WITH items AS (
    SELECT item_id, count(*) AS transaction_count,
           sum(amount::VARCHAR::DECIMAL(38, 2)) AS revenue
    FROM {{current_transactions}}
    WHERE item_id IS NOT NULL AND amount > 0 AND amount < 1e12
    GROUP BY ALL
), ranked AS (
    SELECT *, rank() OVER (ORDER BY revenue DESC) AS revenue_rank,
           sum(revenue) OVER (ORDER BY revenue DESC) - sum(revenue) OVER (PARTITION BY revenue)
               AS ahead,
           sum(revenue) OVER () AS total
    FROM items
)
SELECT item_id, transaction_count, revenue, revenue_rank,
       CASE WHEN revenue_rank = 1 OR 100 * ahead < 80 * total THEN 'A'
            WHEN 100 * ahead < 95 * total THEN 'B'
            ELSE 'C' END AS revenue_class
FROM ranked
