WITH cells AS (
    SELECT 'anweb' AS feed, path, sheet_no, row_no, unnest(cells) AS token, generate_subscripts(cells, 1) - 1 AS position
    FROM anweb_sheet_rows SEMI JOIN quarterly_rows USING (path, row_no)
    WHERE sheet_no = 0
    UNION
    SELECT 'asc', path, sheet_no, row_no, unnest([cells[1], cells[if(sheet LIKE '%EE', 2, 3)]]), unnest([0, 1])
    FROM asc_sheet_rows SEMI JOIN addendum_data USING (path, sheet_no, row_no)
),
fields AS (
    SELECT 'anweb' AS feed, column_name, if(column_name = 'hcpcs_code', 0, row_number() OVER ()) AS position
    FROM (DESCRIBE raw_anweb_codes)
    QUALIFY column_name <> 'clndr_hcpcs_yr_num'
    UNION ALL
    VALUES ('asc', 'hcpcs_code', 0), ('asc', 'hcpcs_description', 1)
)
SELECT feed, column_name, token, count(*) AS row_count
FROM cells JOIN fields USING (feed, position)
WHERE (feed = 'anweb' AND token IN ('0', '0.0')) OR token IN (
    '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
    '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null'
)
GROUP BY ALL
