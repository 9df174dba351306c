-- Each code's status on each load day that lists it.
SELECT
    hcpcs_code,
    added_to_file_date AS load_day,
    CASE
        WHEN max(hcpcs_asc_excluded) = 'N' THEN 'payable'
        WHEN min(hcpcs_asc_excluded) = 'Y' THEN 'excluded'
        ELSE 'both'
    END AS status
FROM raw_asc_codes
WHERE hcpcs_code IS NOT NULL AND added_to_file_date IS NOT NULL AND hcpcs_asc_excluded IN ('N', 'Y')
GROUP BY ALL
