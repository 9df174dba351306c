SELECT
    * EXCLUDE (load_year, act_eff_dt, keyed),
    min(load_year) OVER same_key AS first_year,
    load_year AS last_year,
    count(*) OVER same_key AS publish_count
FROM list_winners
WHERE load_year BETWEEN 2011 AND 2020
WINDOW same_key AS (PARTITION BY hcpcs_code, hcpcs_description, hcpcs_group_begin_dt, added_to_file_date)
QUALIFY load_year = max(load_year) OVER same_key
