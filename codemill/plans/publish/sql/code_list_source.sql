SELECT
    * EXCLUDE (load_year, act_eff_dt, keyed),
    DATE '2019-07-31' AS last_edit_date,
    'new data process from CMS-site by etl' AS user_id,
    rank() OVER (ORDER BY hcpcs_description NULLS LAST, hcpcs_code NULLS LAST) AS list_rank
FROM list_entries
WHERE load_year = 2019
