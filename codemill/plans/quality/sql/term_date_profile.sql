SELECT *, row_number() OVER (ORDER BY row_count DESC, term_dt) AS position
FROM (
    SELECT coalesce(term_dt[1:4] || '-' || term_dt[5:6] || '-' || term_dt[7:8], 'nan--') AS term_dt, count(*) AS row_count
    FROM quarterly_fields
    GROUP BY 1
)
