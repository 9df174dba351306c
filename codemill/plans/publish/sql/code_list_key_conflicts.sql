SELECT
    load_year, hcpcs_code, hcpcs_description, hcpcs_group_begin_dt, added_to_file_date,
    count(*) AS source_rows,
    count(DISTINCT (hcpcs_group, hcpcs_group_end_dt)) > 1 AS values_differ
FROM list_entries
WHERE keyed
GROUP BY ALL
HAVING count(*) > 1
