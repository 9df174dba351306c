SELECT
    hcpc_cd, hcpc_grp1_ind, hcpc_grp1_eff_dt, hcpc_grp1_end_dt,
    CASE
        WHEN published.hcpc_cd IS NULL THEN 'insert'
        WHEN hcpc_grp2_eff_dt IS DISTINCT FROM hcpcs_asc_excluded_dt THEN 'update'
        WHEN hcpc_grp2_end_dt IS DISTINCT FROM last_edit_date THEN 'update'
        ELSE 'unchanged'
    END AS action,
    hcpc_grp2_eff_dt AS old_excluded_dt, hcpcs_asc_excluded_dt AS new_excluded_dt,
    hcpc_grp2_end_dt AS old_edit_dt, last_edit_date AS new_edit_dt
FROM dated_approvals
LEFT JOIN final_asc_codes AS published USING (hcpc_cd, hcpc_grp1_ind, hcpc_grp1_eff_dt, hcpc_grp1_end_dt)
