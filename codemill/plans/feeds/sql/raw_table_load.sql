WITH quarterly AS (
    SELECT DISTINCT * EXCLUDE (row_no) REPLACE (
        coalesce(hcpcs_code, 'nan') AS hcpcs_code,
        coalesce(asc_dt[1:8], 'nan') AS asc_dt,
        coalesce(opps_dt[1:8], 'nan') AS opps_dt,
        coalesce(add_dt[1:8], 'nan') AS add_dt,
        coalesce(act_eff_dt[1:8], 'nan') AS act_eff_dt,
        coalesce(term_dt[1:8], 'nan') AS term_dt
    )
    FROM quarterly_fields
),
monthly AS (
    SELECT DISTINCT
        path, if(length(code) IN (3, 4), lpad(code, 5, '0'), coalesce(code, '00nan')),
        description, addendum = 'EE', received_at::DATE
    FROM addendum_data
    WHERE code IS NOT NULL OR description IS NOT NULL
)
SELECT 'raw_anweb_codes' AS target_table, path, count(quarterly.path) AS rows_loaded
FROM (SELECT DISTINCT path FROM anweb_sheet_rows) LEFT JOIN quarterly USING (path)
GROUP BY path
UNION ALL
SELECT 'raw_asc_codes', path, count(monthly.path)
FROM (SELECT DISTINCT path FROM asc_sheet_rows) LEFT JOIN monthly USING (path)
GROUP BY path
