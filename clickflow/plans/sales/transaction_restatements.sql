SELECT transaction_id, row_number() OVER stated AS version_no,
       make_timestamp(epoch_us(arrived_at)) AS changed_at,
       lag(customer_id) OVER stated AS old_customer_id, customer_id AS new_customer_id,
       lag(item_id) OVER stated AS old_item_id, item_id AS new_item_id,
       lag(amount) OVER stated AS old_amount, amount AS new_amount
FROM txn_records
WHERE transaction_id IS NOT NULL
WINDOW stated AS (PARTITION BY transaction_id ORDER BY arrived_at, file_id, line_no)
QUALIFY version_no > 1 AND (old_customer_id IS DISTINCT FROM new_customer_id
                            OR old_item_id IS DISTINCT FROM new_item_id
                            OR old_amount IS DISTINCT FROM new_amount)
