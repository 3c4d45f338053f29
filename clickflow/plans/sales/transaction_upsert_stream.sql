SELECT transaction_id, customer_id, item_id, amount, first_arrival, last_arrival, versions
FROM {{current_transactions}}
JOIN (
    SELECT transaction_id, make_timestamp(epoch_us(min(arrived_at))) AS first_arrival,
           make_timestamp(epoch_us(max(arrived_at))) AS last_arrival, count(*) AS versions
    FROM txn_records
    GROUP BY ALL
) USING (transaction_id)
