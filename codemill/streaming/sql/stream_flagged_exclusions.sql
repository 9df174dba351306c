SELECT DISTINCT hcpcs_code, excluded_dt, load_year
FROM (
    SELECT hcpcs_code, hcpcs_asc_excluded_dt AS excluded_dt, year(hcpcs_asc_excluded_dt)::INTEGER AS load_year
    FROM raw_asc_codes
    WHERE hcpcs_asc_excluded = 'Y'
)
SEMI JOIN (SELECT * FROM typed_anweb WHERE asc_grp = 'YY') USING (hcpcs_code, load_year)
