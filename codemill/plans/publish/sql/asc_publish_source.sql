SELECT DISTINCT
    approvals.*,
    NULL::VARCHAR AS hcpc_grp2_ind, hcpcs_asc_excluded_dt AS hcpc_grp2_eff_dt, last_edit_date AS hcpc_grp2_end_dt,
    NULL::VARCHAR AS hcpc_grp3_ind, NULL::DATE AS hcpc_grp3_eff_dt, NULL::DATE AS hcpc_grp3_end_dt
FROM approvals LEFT JOIN raw_asc_codes ON hcpc_cd = hcpcs_code
