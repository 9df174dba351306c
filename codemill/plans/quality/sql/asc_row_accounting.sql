SELECT
    path, sheet_no, sheet, addendum,
    count(*) AS total_rows,
    count(*) FILTER (depth <= 0) AS preamble_rows,
    count(*) FILTER (depth > 0 AND NOT headed) AS refused_rows,
    count(*) FILTER (depth > 0 AND headed AND depth > row_cap) AS over_cap_rows,
    count(*) FILTER (is_data AND coalesce(code, description) IS NULL) AS blank_rows,
    count(*) FILTER (is_data AND coalesce(code, description) IS NOT NULL) AS kept_rows
FROM (SELECT *, headed AND depth BETWEEN 1 AND coalesce(row_cap, depth) AS is_data FROM addendum_rows)
GROUP BY ALL
