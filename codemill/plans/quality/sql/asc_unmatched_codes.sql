WITH unmatched AS (
    SELECT
        hcpcs_code,
        translate(
            rtrim(regexp_replace(hcpcs_code, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'), '*'),
            'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
        ) AS cleaned,
        count(*) AS row_count
    FROM raw_asc_codes ANTI JOIN raw_anweb_codes USING (hcpcs_code)
    WHERE hcpcs_code IS NOT NULL
    GROUP BY hcpcs_code
),
repaired AS (SELECT *, if(length(cleaned) IN (3, 4), lpad(cleaned, 5, '0'), cleaned) AS repaired_code FROM unmatched)
SELECT hcpcs_code, repaired_code, (repaired_code IN (SELECT hcpcs_code FROM raw_anweb_codes)) IS TRUE AS recovered, row_count
FROM repaired
