SELECT
    hcpcs_code, hcpcs_description, hcpcs_group_begin_dt, added_to_file_date,
    CASE
        WHEN listed.hcpcs_code IS NULL THEN 'insert'
        WHEN listed.hcpcs_group IS DISTINCT FROM won.hcpcs_group THEN 'update'
        WHEN listed.hcpcs_group_end_dt IS DISTINCT FROM won.hcpcs_group_end_dt THEN 'update'
        ELSE 'restamp'
    END AS action,
    listed.hcpcs_group AS old_group, won.hcpcs_group AS new_group,
    listed.hcpcs_group_end_dt AS old_end_dt, won.hcpcs_group_end_dt AS new_end_dt
FROM list_winners AS won
LEFT JOIN warehouse_code_list AS listed USING (hcpcs_code, hcpcs_description, hcpcs_group_begin_dt, added_to_file_date)
WHERE load_year = 2020
