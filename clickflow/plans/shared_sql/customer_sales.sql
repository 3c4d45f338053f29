-- The number and sum of each customer's current transactions.
SELECT customer_id, count(*) AS transaction_count,
       round(coalesce(sum(amount) FILTER (isfinite(amount)), 0), 2) AS total_amount
FROM {{current_transactions}}
GROUP BY ALL
