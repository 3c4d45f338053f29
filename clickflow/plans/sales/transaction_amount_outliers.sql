WITH sales AS (
    SELECT * FROM {{current_transactions}}
    WHERE item_id IS NOT NULL AND isfinite(amount) AND amount > 0
), medians AS (
    SELECT item_id, list(amount ORDER BY amount)[(count(*) + 1) // 2] AS median_amount
    FROM sales
    GROUP BY item_id
    HAVING count(*) >= 5
)
SELECT transaction_id, customer_id, item_id, amount, median_amount,
       CASE WHEN amount > 10 * median_amount THEN 'high'
            WHEN 10 * amount < median_amount THEN 'low' END AS direction
FROM sales JOIN medians USING (item_id)
WHERE direction IS NOT NULL
