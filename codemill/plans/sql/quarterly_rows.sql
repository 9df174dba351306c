-- The data rows of quarterly workbooks, once each, with missing cells as null. Cells count from 1.
SELECT
    *,
    regexp_replace(cells[1], '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS code,
    CASE WHEN regexp_matches(path, '^data/[0-9]{4}/(0[1-9]|1[0-2])/') THEN replace(path[6:12], '/', '-') END AS drop_month
FROM (
    SELECT DISTINCT
        path, row_no, received_at,
        [
            CASE WHEN cell NOT IN (
                '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
                '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', '0', '0.0'
            ) THEN cell END
            FOR cell IN cells
        ] AS cells
    FROM anweb_sheet_rows
    WHERE sheet_no = 0 AND row_no > 10
        AND path IN (SELECT path FROM anweb_sheet_rows WHERE sheet_no = 0 AND row_no = 10 AND cells[1] = 'HCPC')
)
