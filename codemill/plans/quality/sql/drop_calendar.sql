WITH workbooks AS (
    SELECT feed, make_date(path[6:9]::INTEGER, path[11:12]::INTEGER, 1) AS month, min(received_at)::DATE AS arrival
    FROM (
        SELECT 'anweb' AS feed, path, received_at FROM anweb_sheet_rows
        UNION ALL
        SELECT 'asc', path, received_at FROM asc_sheet_rows
    )
    WHERE regexp_matches(path, '^data/[0-9]{4}/(0[1-9]|1[0-2])/')
    GROUP BY feed, path
),
months AS (
    SELECT feed, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM workbooks
    GROUP BY feed
)
SELECT
    feed, strftime(month, '%Y-%m') AS drop_month,
    count(arrival) AS workbook_count, count(*) FILTER (arrival > last_day(month)) AS late_count,
    min(arrival) AS first_arrival, max(arrival) AS last_arrival
FROM months LEFT JOIN workbooks USING (feed, month)
WHERE arrival IS NOT NULL OR feed = 'asc' OR month(month) IN (1, 4, 7, 10)
GROUP BY feed, month
