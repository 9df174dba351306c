WITH newest AS (
    SELECT hcpcs_code, arg_max(status, load_day) AS status, max(load_day) AS last_listed FROM daily_statuses GROUP BY ALL
)
SELECT hcpcs_code, hcpcs_description, max(hcpcs_group) AS hcpcs_group, coalesce(status, 'unlisted') AS asc_status, last_listed
FROM list_entries LEFT JOIN newest USING (hcpcs_code)
WHERE load_year = 2020 AND hcpcs_code IS NOT NULL AND hcpcs_description IS NOT NULL
GROUP BY ALL
