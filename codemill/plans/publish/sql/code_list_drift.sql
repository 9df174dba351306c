SELECT
    hcpcs_code, hcpcs_description, hcpcs_group_begin_dt, added_to_file_date,
    CASE
        WHEN bool_and(in_warehouse) THEN 'only_warehouse'
        WHEN NOT bool_or(in_warehouse) THEN 'only_online'
        WHEN count(DISTINCT variant) > count(DISTINCT variant) FILTER (in_warehouse) THEN 'values'
        WHEN count(DISTINCT variant) > count(DISTINCT variant) FILTER (NOT in_warehouse) THEN 'values'
        WHEN count(*) FILTER (in_warehouse) <> count(*) FILTER (NOT in_warehouse) THEN 'copies'
    END AS drift,
    count(*) FILTER (in_warehouse) AS warehouse_rows,
    count(*) FILTER (NOT in_warehouse) AS online_rows
FROM (
    SELECT *, (hcpcs_group, hcpcs_group_end_dt) AS variant, true AS in_warehouse FROM warehouse_code_list
    UNION ALL
    SELECT *, (hcpcs_group, hcpcs_group_end_dt), false FROM online_code_list
)
GROUP BY hcpcs_code, hcpcs_description, hcpcs_group_begin_dt, added_to_file_date
HAVING drift IS NOT NULL
