SELECT feed, hcpcs_code, length(hcpcs_code)::INTEGER AS code_length, length(hcpcs_code) = 5 AS is_valid, count(*) AS row_count
FROM (
    SELECT 'anweb' AS feed, code AS hcpcs_code FROM quarterly_rows
    UNION ALL
    SELECT 'asc', regexp_replace(
        if(length(code) IN (3, 4), lpad(code, 5, '0'), code), '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'
    )
    FROM addendum_data
)
WHERE hcpcs_code IS NOT NULL
GROUP BY feed, hcpcs_code
