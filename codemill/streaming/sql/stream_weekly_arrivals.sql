SELECT
    date_trunc('week', received_at)::DATE AS week_start,
    CASE WHEN regexp_matches(path, '^data/[0-9]{4}/(0[1-9]|1[0-2])/') THEN replace(path[6:12], '/', '-') END AS drop_month,
    count(*) AS landed_rows,
    count(DISTINCT (path, sheet_no, row_no)) AS distinct_rows,
    count(DISTINCT path) AS workbook_count
FROM anweb_sheet_rows
GROUP BY ALL
