-- The raw quarterly rows with their year and dates as values, which are null where the text is malformed.
SELECT
    *,
    CASE WHEN regexp_full_match(clndr_hcpcs_yr_num, '[0-9]{4}') THEN clndr_hcpcs_yr_num::INTEGER END AS load_year,
    CASE
        WHEN regexp_full_match(COLUMNS('(.*)_dt$'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND COLUMNS('(.*)_dt$') > '0001'
        THEN try_cast(COLUMNS('(.*)_dt$') AS DATE)
    END AS '\1_day'
FROM raw_anweb_codes
