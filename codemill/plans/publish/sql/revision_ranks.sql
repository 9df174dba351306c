SELECT
    hcpcs_code, printf('%04d', load_year) AS clndr_hcpcs_yr_num, hcpcs_description, hcpcs_group,
    hcpcs_group_begin_dt AS asc_dt, hcpcs_group_end_dt AS term_dt, added_to_file_date AS add_dt, act_eff_dt,
    rank() OVER (PARTITION BY hcpcs_code ORDER BY load_year DESC, act_eff_dt DESC NULLS FIRST) AS rnk
FROM list_entries
