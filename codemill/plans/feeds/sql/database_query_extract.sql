SELECT year(added_to_file_date)::INTEGER AS load_year, added_to_file_date, hcpcs_code, hcpcs_description, hcpcs_asc_excluded
FROM raw_asc_codes
QUALIFY added_to_file_date IS NOT DISTINCT FROM max(added_to_file_date) OVER (PARTITION BY year(added_to_file_date))
