WITH checked AS (
    SELECT
        *,
        depth > 0 AND regexp_matches(code, '[0-9]')
            AND regexp_full_match(code, '[\t-\r\x{85}\p{Z}]*[A-Za-z0-9]{3,5}\*?[\t-\r\x{85}\p{Z}]*') AS is_code
    FROM addendum_rows
    WHERE headed
)
SELECT
    path, sheet_no, sheet, row_cap, inferred_cap::INTEGER AS inferred_cap,
    count(*) FILTER (is_code AND depth > row_cap) AS lost_rows,
    count(code) FILTER (depth > inferred_cap AND depth <= coalesce(row_cap, depth)) AS leaked_rows
FROM (SELECT *, max(if(is_code, depth, 0)) OVER (PARTITION BY path, sheet_no, sheet) AS inferred_cap FROM checked)
GROUP BY ALL
