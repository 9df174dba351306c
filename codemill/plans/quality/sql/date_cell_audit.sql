SELECT
    drop_month, column_name,
    count(*) - count(cell) AS missing_count, count(day) AS valid_count, count(cell) - count(day) AS invalid_count,
    min(day) AS min_date, max(day) AS max_date
FROM (
    SELECT *, if(regexp_full_match(cell, '[0-9]{8}') AND cell > '0001', try_strptime(cell, '%Y%m%d')::DATE, NULL) AS day
    FROM quarterly_fields UNPIVOT INCLUDE NULLS (cell FOR column_name IN (asc_dt, opps_dt, add_dt, act_eff_dt, term_dt))
)
WHERE drop_month IS NOT NULL AND hcpcs_code IS NOT NULL
GROUP BY ALL
