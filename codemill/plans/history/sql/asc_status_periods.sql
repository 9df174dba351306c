SELECT hcpcs_code, status, min(load_day) AS valid_from, last(next_day ORDER BY load_day) - 1 AS valid_to, count(*) AS load_count
FROM (
    SELECT *, load_no - row_number() OVER (PARTITION BY hcpcs_code, status ORDER BY load_day) AS run
    FROM daily_statuses JOIN load_calendar USING (load_day)
)
GROUP BY hcpcs_code, status, run
