SELECT
    hcpcs_code, load_day, previous_day,
    coalesce(earlier.status, 'absent') AS old_status, coalesce(later.status, 'absent') AS new_status
FROM daily_statuses AS later
FULL JOIN (
    SELECT hcpcs_code, next_day AS load_day, status FROM daily_statuses JOIN load_calendar USING (load_day)
) AS earlier USING (hcpcs_code, load_day)
JOIN load_calendar USING (load_day)
WHERE previous_day IS NOT NULL AND earlier.status IS DISTINCT FROM later.status
