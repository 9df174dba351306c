SELECT
    hcpcs_code, hcpcs_asc_excluded, hcpcs_description,
    min(added_to_file_date) OVER same_code AS first_listed,
    added_to_file_date AS last_listed,
    min(added_to_file_date) FILTER (hcpcs_asc_excluded = 'Y') OVER same_code AS first_excluded
FROM raw_asc_codes
WHERE hcpcs_code IS NOT NULL AND added_to_file_date IS NOT NULL AND hcpcs_asc_excluded IN ('N', 'Y')
WINDOW same_code AS (PARTITION BY hcpcs_code)
QUALIFY 1 = row_number() OVER (
    PARTITION BY hcpcs_code ORDER BY added_to_file_date DESC, hcpcs_asc_excluded DESC, hcpcs_description DESC NULLS LAST
)
