SELECT hcpcs_code, rule, count(*) AS row_count
FROM (
    SELECT
        hcpcs_code,
        regexp_full_match(hcpcs_code, '[A-Z0-9]{2}|[A-Z0-9]{5}') IS NOT TRUE AS bad_code,
        load_year IS NULL AS bad_year,
        list_count([nullif(text, 'nan--') FOR text IN [asc_dt, opps_dt, add_dt, act_eff_dt, term_dt]])
            > list_count([asc_day, opps_day, add_day, act_eff_day, term_day]) AS bad_date,
        term_day < add_day AS ends_before_added,
        asc_grp = 'YY' AND asc_day IS NULL AS flag_without_date
    FROM typed_anweb
)
UNPIVOT (broken FOR rule IN (bad_code, bad_year, bad_date, ends_before_added, flag_without_date))
WHERE broken
GROUP BY ALL
