SELECT
    hcpcs_code, column_name[:-2] AS attribute, value,
    min(column_name[-1])::INTEGER AS first_slot,
    min(load_year) AS first_year, max(load_year) AS last_year, count(DISTINCT load_year) AS year_count
FROM typed_anweb UNPIVOT (value FOR column_name IN (COLUMNS('^(price|cim|mcm|labcert|xref|tos)[0-9]$')))
WHERE hcpcs_code IS NOT NULL AND load_year IS NOT NULL AND value <> ''
GROUP BY ALL
