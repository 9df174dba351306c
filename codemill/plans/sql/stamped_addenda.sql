-- The surgery-center code table, which the batch feed and the streaming feed both arrive at.
SELECT DISTINCT
    CASE WHEN length(code) IN (3, 4) THEN lpad(code, 5, '0') ELSE coalesce(code, '00nan') END AS hcpcs_code,
    description AS hcpcs_description,
    if(addendum = 'EE', 'Y', 'N') AS hcpcs_asc_excluded,
    if(addendum = 'EE', received_at::DATE, NULL) AS hcpcs_asc_excluded_dt,
    'Y' AS hcpcs_group,
    make_date(year(received_at), 1, 1) AS hcpcs_group_begin_dt,
    make_date(year(received_at), 12, 31) AS hcpcs_group_end_dt,
    received_at::DATE AS added_to_file_date,
    received_at::DATE AS last_edit_date,
    if(addendum = 'EE', 'Raw asc data excluded for 2020 payment from CMS', 'Raw asc data from CMS') AS user_id
FROM addendum_data
WHERE code IS NOT NULL OR description IS NOT NULL
