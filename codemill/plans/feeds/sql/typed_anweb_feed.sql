SELECT DISTINCT * EXCLUDE (path, row_no, drop_month) REPLACE (
    try_strptime(asc_dt, '%Y%m%d')::DATE AS asc_dt,
    try_strptime(opps_dt, '%Y%m%d')::DATE AS opps_dt,
    try_strptime(add_dt, '%Y%m%d')::DATE AS add_dt,
    try_strptime(act_eff_dt, '%Y%m%d')::DATE AS act_eff_dt,
    try_strptime(term_dt, '%Y%m%d')::DATE AS term_dt
)
FROM quarterly_fields
WHERE length(hcpcs_code) = 5 AND list_bool_and([
    cell IS NULL OR (regexp_full_match(cell, '[0-9]{8}') AND cell > '0001' AND try_strptime(cell, '%Y%m%d') IS NOT NULL)
    FOR cell IN [asc_dt, opps_dt, add_dt, act_eff_dt, term_dt]
])
