SELECT
    hcpc_cd, hcpc_grp1_eff_dt, hcpc_grp1_end_dt,
    count(*) AS source_rows, count(hcpcs_asc_excluded_dt) AS excluded_rows
FROM approvals
JOIN (SELECT DISTINCT hcpcs_code, hcpcs_asc_excluded_dt, last_edit_date FROM raw_asc_codes) ON hcpc_cd = hcpcs_code
WHERE hcpc_grp1_eff_dt IS NOT NULL AND hcpc_grp1_end_dt IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
