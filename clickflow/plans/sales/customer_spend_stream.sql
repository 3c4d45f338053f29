SELECT customer_id, min(customer_name) AS customer_name, transaction_count, total_amount
FROM {{customer_sales}} JOIN customer_names USING (customer_id)
GROUP BY ALL
