-- The sales lines below the headers, each with its unquoted fields; empty ones are null.
SELECT *,
       list_transform(
           regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
           lambda field: nullif(
               CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
       ) AS fields
FROM txn_lines
WHERE line_no <> 1
