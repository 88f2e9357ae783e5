WITH cleaned AS (
    SELECT file_name, line_no,
           CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, chr(13) || '$', ''), '^' || chr(65279), '')
                ELSE regexp_replace(line, chr(13) || '$', '') END AS text
    FROM txn_files
), data_lines AS (
    SELECT * FROM cleaned WHERE line_no <> 1 AND text <> ''
), split AS (
    SELECT file_name, line_no, text,
           CASE WHEN NOT contains(text, '"') THEN string_split(text, ',')
                WHEN regexp_full_match(text, '(?:[^"]|"[^"]*")*')
                     AND regexp_full_match(text, '((?:[^,"]|"[^"]*")*),((?:[^,"]|"[^"]*")*),((?:[^,"]|"[^"]*")*),((?:[^,"]|"[^"]*")*),((?:[^,"]|"[^"]*")*),((?:[^,"]|"[^"]*")*)')
                THEN [regexp_extract(text, '^((?:[^,"]|"[^"]*")*),((?:[^,"]|"[^"]*")*),((?:[^,"]|"[^"]*")*),((?:[^,"]|"[^"]*")*),((?:[^,"]|"[^"]*")*),((?:[^,"]|"[^"]*")*)$', 1),
                      regexp_extract(text, '^((?:[^,"]|"[^"]*")*),((?:[^,"]|"[^"]*")*),((?:[^,"]|"[^"]*")*),((?:[^,"]|"[^"]*")*),((?:[^,"]|"[^"]*")*),((?:[^,"]|"[^"]*")*)$', 2),
                      regexp_extract(text, '^((?:[^,"]|"[^"]*")*),((?:[^,"]|"[^"]*")*),((?:[^,"]|"[^"]*")*),((?:[^,"]|"[^"]*")*),((?:[^,"]|"[^"]*")*),((?:[^,"]|"[^"]*")*)$', 3),
                      regexp_extract(text, '^((?:[^,"]|"[^"]*")*),((?:[^,"]|"[^"]*")*),((?:[^,"]|"[^"]*")*),((?:[^,"]|"[^"]*")*),((?:[^,"]|"[^"]*")*),((?:[^,"]|"[^"]*")*)$', 4),
                      regexp_extract(text, '^((?:[^,"]|"[^"]*")*),((?:[^,"]|"[^"]*")*),((?:[^,"]|"[^"]*")*),((?:[^,"]|"[^"]*")*),((?:[^,"]|"[^"]*")*),((?:[^,"]|"[^"]*")*)$', 5),
                      regexp_extract(text, '^((?:[^,"]|"[^"]*")*),((?:[^,"]|"[^"]*")*),((?:[^,"]|"[^"]*")*),((?:[^,"]|"[^"]*")*),((?:[^,"]|"[^"]*")*),((?:[^,"]|"[^"]*")*)$', 6)]
           END AS raw_fields
    FROM data_lines
), fields AS (
    SELECT file_name, line_no,
           [replace(regexp_replace(f, '"((?:[^"]|"")*)"', '\1', 'g'), '""', '"') FOR f IN raw_fields] AS f
    FROM split WHERE len(raw_fields) = 6
), typed AS (
    SELECT file_name, line_no,
           CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS txn_id,
           CASE WHEN regexp_full_match(f[2], '[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS account_id,
           f[3] AS category,
           CASE WHEN f[4] <> '' THEN f[4] END AS merchant,
           CASE WHEN regexp_full_match(f[5], '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(f[5] AS DECIMAL(18,2)) END AS amount,
           CASE WHEN regexp_full_match(f[6], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f[6] AS DATE) END AS txn_date
    FROM fields
)
SELECT file_name, line_no, txn_id, account_id, category, merchant, amount, txn_date
FROM typed
WHERE txn_id IS NOT NULL AND account_id IS NOT NULL AND category <> '' AND amount IS NOT NULL AND txn_date IS NOT NULL
