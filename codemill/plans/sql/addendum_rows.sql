-- Every row of every addendum sheet, once each, with what decides whether it is a data row.
SELECT
    path, sheet_no, sheet, addendum, row_no, header_row, row_cap, received_at,
    cells[1] AS code,
    cells[CASE addendum WHEN 'EE' THEN 2 ELSE 3 END] AS description,
    cells[4] AS indicator, cells[5] AS rate,
    count(*) FILTER (row_no = header_row AND cells[1] = 'HCPCS Code') OVER (PARTITION BY path, sheet_no, sheet) > 0 AS headed,
    row_no::BIGINT - header_row AS depth
FROM (
    SELECT DISTINCT
        path, sheet_no, sheet, row_no, received_at,
        right(sheet, 2) AS addendum,
        CASE right(sheet, 2) WHEN 'BB' THEN 2 ELSE 3 END AS header_row,
        [
            CASE WHEN cell NOT IN (
                '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
                '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null'
            ) THEN cell END
            FOR cell IN cells
        ] AS cells
    FROM asc_sheet_rows
    WHERE right(sheet, 6) IN ('ASC AA', 'ASC BB', 'ASC EE')
)
LEFT JOIN sheet_caps USING (path, sheet)
