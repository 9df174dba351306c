SELECT
    hcpc_cd, hcpc_grp1_ind, hcpc_grp1_eff_dt, hcpc_grp1_end_dt, hcpc_grp2_ind,
    if(offered, hcpcs_asc_excluded_dt, hcpc_grp2_eff_dt) AS hcpc_grp2_eff_dt,
    if(offered, last_edit_date, hcpc_grp2_end_dt) AS hcpc_grp2_end_dt,
    hcpc_grp3_ind, hcpc_grp3_eff_dt, hcpc_grp3_end_dt
FROM final_asc_codes FULL JOIN dated_approvals USING (hcpc_cd, hcpc_grp1_ind, hcpc_grp1_eff_dt, hcpc_grp1_end_dt)
