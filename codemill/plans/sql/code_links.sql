-- The distinct cross-references.
SELECT DISTINCT *
FROM (SELECT hcpcs_code, unnest([xref1, xref2, xref3, xref4, xref5]) AS target_code FROM raw_anweb_codes)
WHERE hcpcs_code <> '' AND target_code <> ''
