SELECT
    * EXCLUDE (path),
    count(DISTINCT path) AS workbook_count,
    (stamped_year <> drop_month[1:4]::INTEGER) IS TRUE AS stamp_leaves_drop_year,
    stamped_year <> effective_year AS missed_by_publish
FROM (
    SELECT
        path, drop_month,
        year(received_at)::INTEGER AS stamped_year,
        (year(received_at) + if(month(received_at) >= 8, 1, 0))::INTEGER AS effective_year
    FROM quarterly_rows
)
GROUP BY drop_month, stamped_year, effective_year
