SELECT
    *,
    CASE
        WHEN hcpcs_code || hcpcs_description || hcpcs_group_begin_dt || added_to_file_date IS NULL THEN 'null_key'
        WHEN hcpcs_code IN (SELECT hcpcs_code FROM raw_anweb_codes WHERE clndr_hcpcs_yr_num = '2020') THEN 'superseded'
        WHEN hcpcs_code IN (SELECT hcpcs_code FROM raw_anweb_codes) THEN 'withdrawn'
        ELSE 'unknown_code'
    END AS reason
FROM warehouse_code_list
ANTI JOIN (SELECT * FROM list_entries WHERE load_year = 2020)
    USING (hcpcs_code, hcpcs_description, hcpcs_group_begin_dt, added_to_file_date)
