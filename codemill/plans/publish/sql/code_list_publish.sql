SELECT * FROM merged_lists
UNION ALL BY NAME
SELECT
    unnest(['warehouse', 'online']) AS target, * EXCLUDE (load_year, act_eff_dt, keyed),
    DATE '2019-10-15' AS last_edit_date, 'new data process from CMS-site by etl' AS user_id
FROM list_entries
WHERE load_year = 2020 AND NOT keyed
