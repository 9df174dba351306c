WITH sheets AS (
    SELECT
        'anweb' AS feed, path, sheet_no, NULL::VARCHAR AS sheet, 10 AS expected_row,
        first(row_no ORDER BY row_no <> 10, row_no) FILTER (cells[1] = 'HCPC') AS found_row,
        bool_or(
            row_no = 10 AND list_select(cells, [33, 36, 45, 46, 47])
            IS DISTINCT FROM ['ASC_DT', 'OPPS_DT', 'ADD DT', 'ACT EFF DT', 'TERM DT']
        ) AS renamed
    FROM anweb_sheet_rows
    WHERE sheet_no = 0
    GROUP BY path, sheet_no
    UNION ALL
    SELECT
        'asc', path, sheet_no, sheet, header_row,
        first(row_no ORDER BY row_no <> header_row, row_no) FILTER (code = 'HCPCS Code'),
        false
    FROM addendum_rows
    GROUP BY path, sheet_no, sheet, header_row
)
SELECT
    * EXCLUDE (renamed),
    CASE
        WHEN found_row IS NULL THEN 'no_header'
        WHEN found_row <> expected_row THEN 'shifted'
        WHEN renamed THEN 'renamed'
        ELSE 'ok'
    END AS status
FROM sheets
