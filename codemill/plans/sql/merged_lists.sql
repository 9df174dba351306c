-- Both code lists after the winners of the year 2020 have been merged in on 15 October 2019.
SELECT
    target, hcpcs_code, hcpcs_description,
    if(won.keyed, won.hcpcs_group, listed.hcpcs_group) AS hcpcs_group,
    hcpcs_group_begin_dt,
    if(won.keyed, won.hcpcs_group_end_dt, listed.hcpcs_group_end_dt) AS hcpcs_group_end_dt,
    added_to_file_date,
    if(won.keyed, DATE '2019-10-15', last_edit_date) AS last_edit_date,
    if(won.keyed, 'new data process from CMS-site by etl', user_id) AS user_id
FROM (
    SELECT 'warehouse' AS target, * FROM warehouse_code_list
    UNION ALL
    SELECT 'online', * FROM online_code_list
) AS listed
FULL JOIN (SELECT unnest(['warehouse', 'online']) AS target, * FROM list_winners WHERE load_year = 2020) AS won
    USING (target, hcpcs_code, hcpcs_description, hcpcs_group_begin_dt, added_to_file_date)
