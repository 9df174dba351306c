WITH texts AS (
    SELECT hcpcs_code AS code, short_description AS text, 'anweb' AS source, load_year, act_eff_day AS day FROM typed_anweb
    UNION ALL
    SELECT hcpcs_code, hcpcs_description, 'asc', NULL, added_to_file_date FROM raw_asc_codes
    UNION ALL
    SELECT hcpc, descriptor, 'descriptors', NULL, NULL FROM raw_descriptors
)
SELECT
    upper(regexp_extract(code, '[A-Za-z0-9]{5}')) AS hcpcs_code,
    first(text ORDER BY source, load_year DESC NULLS LAST, day DESC NULLS LAST, text DESC) FILTER (text <> '') AS description,
    min(source) FILTER (text <> '') AS description_source,
    bool_or(source = 'anweb') AS in_anweb,
    bool_or(source = 'asc') AS in_asc,
    bool_or(source = 'descriptors') AS in_descriptors
FROM texts
WHERE regexp_full_match(code, '[\t-\r\x{85}\p{Z}]*[A-Za-z0-9]{5}[\t-\r\x{85}\p{Z}]*')
GROUP BY 1
