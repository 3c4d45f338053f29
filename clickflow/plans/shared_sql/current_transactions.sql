-- The last stated row of each transaction.
SELECT *
FROM txn_records
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY arrived_at DESC, file_id DESC, line_no DESC) = 1
