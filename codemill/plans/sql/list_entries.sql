-- The distinct quarterly rows with a well-formed year, under the code lists' column names.
SELECT DISTINCT
    load_year, hcpcs_code, short_description AS hcpcs_description, if(asc_grp = 'YY', 'Y', NULL) AS hcpcs_group,
    asc_dt AS hcpcs_group_begin_dt, term_dt AS hcpcs_group_end_dt, add_dt AS added_to_file_date, act_eff_dt,
    hcpcs_code || short_description || asc_dt || add_dt IS NOT NULL AS keyed
FROM typed_anweb
WHERE load_year IS NOT NULL
