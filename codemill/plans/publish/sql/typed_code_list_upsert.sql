WITH listed AS (
    SELECT
        hcpcs_code, hcpcs_description, hcpcs_group, last_edit_date, user_id,
        CASE
            WHEN regexp_full_match(COLUMNS('_dt|added'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND COLUMNS('_dt|added') > '0001'
            THEN try_cast(COLUMNS('_dt|added') AS DATE)
        END
    FROM online_code_list
),
won AS (
    SELECT
        hcpcs_code, short_description AS hcpcs_description, if(asc_grp = 'YY', 'Y', NULL) AS hcpcs_group,
        asc_day AS hcpcs_group_begin_dt, term_day AS hcpcs_group_end_dt, add_day AS added_to_file_date,
        DATE '2019-10-15' AS last_edit_date, 'new data process from CMS-site by etl' AS user_id
    FROM typed_anweb
    WHERE load_year = 2020
    QUALIFY 1 = row_number() OVER (
        PARTITION BY hcpcs_code, short_description, asc_day, add_day
        ORDER BY act_eff_day DESC NULLS LAST, term_day DESC NULLS LAST, hcpcs_group DESC NULLS LAST
    )
)
SELECT
    coalesce(won.hcpcs_code, listed.hcpcs_code) AS hcpcs_code,
    coalesce(won.hcpcs_description, listed.hcpcs_description) AS hcpcs_description,
    if(won.user_id IS NULL, listed.hcpcs_group, won.hcpcs_group) AS hcpcs_group,
    coalesce(won.hcpcs_group_begin_dt, listed.hcpcs_group_begin_dt) AS hcpcs_group_begin_dt,
    if(won.user_id IS NULL, listed.hcpcs_group_end_dt, won.hcpcs_group_end_dt) AS hcpcs_group_end_dt,
    coalesce(won.added_to_file_date, listed.added_to_file_date) AS added_to_file_date,
    coalesce(won.last_edit_date, listed.last_edit_date) AS last_edit_date,
    coalesce(won.user_id, listed.user_id) AS user_id
FROM listed FULL JOIN won
    ON listed.hcpcs_code IS NOT DISTINCT FROM won.hcpcs_code
    AND listed.hcpcs_description IS NOT DISTINCT FROM won.hcpcs_description
    AND listed.hcpcs_group_begin_dt IS NOT DISTINCT FROM won.hcpcs_group_begin_dt
    AND listed.added_to_file_date IS NOT DISTINCT FROM won.added_to_file_date
