SELECT file_id, line_no, transaction_id, customer_id, amount,
       CASE WHEN customer_id IS NULL THEN 'no_customer'
            WHEN ltrim(trim(customer_id, ' '), '0')
                 IN (SELECT ltrim(trim(customer_id, ' '), '0') FROM customer_names)
                THEN 'misspelled'
            ELSE 'unlisted' END AS reason
FROM txn_records ANTI JOIN customer_names USING (customer_id)
