SELECT
    hcpcs_code, short_description,
    CASE WHEN regexp_full_match(act_eff_dt, '[0-9]{8}') AND act_eff_dt > '0001'
        THEN try_strptime(act_eff_dt, '%Y%m%d')::DATE
    END AS act_eff_dt,
    min(drop_month) AS first_drop, max(drop_month) AS last_drop,
    count(DISTINCT drop_month) AS drop_count, count(DISTINCT path) AS workbook_count
FROM quarterly_fields
WHERE drop_month IS NOT NULL AND hcpcs_code IS NOT NULL AND short_description IS NOT NULL
GROUP BY 1, 2, 3
