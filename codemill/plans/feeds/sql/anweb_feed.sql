SELECT DISTINCT * EXCLUDE (path, row_no, drop_month) REPLACE (
    coalesce(hcpcs_code, 'nan') AS hcpcs_code,
    clndr_hcpcs_yr_num::VARCHAR AS clndr_hcpcs_yr_num,
    coalesce(asc_dt[1:4] || '-' || asc_dt[5:6] || '-' || asc_dt[7:8], 'nan--') AS asc_dt,
    coalesce(opps_dt[1:4] || '-' || opps_dt[5:6] || '-' || opps_dt[7:8], 'nan--') AS opps_dt,
    coalesce(add_dt[1:4] || '-' || add_dt[5:6] || '-' || add_dt[7:8], 'nan--') AS add_dt,
    coalesce(act_eff_dt[1:4] || '-' || act_eff_dt[5:6] || '-' || act_eff_dt[7:8], 'nan--') AS act_eff_dt,
    coalesce(term_dt[1:4] || '-' || term_dt[5:6] || '-' || term_dt[7:8], 'nan--') AS term_dt
)
FROM quarterly_fields
