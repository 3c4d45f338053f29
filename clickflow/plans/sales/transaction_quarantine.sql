SELECT file_id, line_no,
       CASE WHEN file_id IN (SELECT file_id FROM txn_lines WHERE line_no = 1
                             AND regexp_full_match(line_text, '\x{FEFF}?customerId,customerName'))
                THEN 'foreign_file'
            WHEN regexp_full_match(coalesce(line_text, ''), ' *') THEN 'blank'
            WHEN NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){4}')
                THEN 'bad_shape'
            WHEN try_cast(regexp_extract(fields[1], '^-?\d+$') AS BIGINT) IS NULL
                THEN 'bad_transaction_id'
            WHEN fields[2] IS NULL THEN 'no_customer'
            WHEN try_cast(regexp_extract(fields[3], '^-?\d+$') AS BIGINT) IS NULL THEN 'bad_item_id'
            WHEN NOT regexp_full_match(coalesce(fields[4], ''), '-?\d+(\.\d+)?') THEN 'bad_amount'
       END AS reason,
       line_text
FROM {{sales_fields}}
WHERE reason IS NOT NULL
