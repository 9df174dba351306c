SELECT
    clndr_hcpcs_yr_num,
    load_year AS year_number,
    count(*) AS row_count,
    count(DISTINCT hcpcs_code) AS code_count,
    (load_year >= 2013) IS TRUE AS in_recent_years,
    (load_year = 2019) IS TRUE AS effective_in_july,
    (load_year = 2020) IS TRUE AS effective_in_august
FROM typed_anweb
GROUP BY clndr_hcpcs_yr_num, load_year
