SELECT
    path,
    first_row AS row_no,
    max(code) FILTER (line_no = first_row) AS hcpcs_code,
    count(*)::INTEGER AS line_count,
    string_agg(text, ' ' ORDER BY line_no) AS long_description
FROM (
    SELECT
        path, row_no AS line_no, code, cells[4] AS text,
        max(row_no) FILTER (cells[3] IN ('3', '7')) OVER (PARTITION BY path ORDER BY row_no) AS first_row
    FROM quarterly_rows
    WHERE cells[3] IN ('3', '4', '7', '8')
)
WHERE first_row IS NOT NULL
GROUP BY path, first_row
