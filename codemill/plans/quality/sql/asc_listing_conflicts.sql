SELECT
    hcpcs_code,
    count(*) FILTER (status = 'both') AS conflict_loads,
    count(*) AS listed_loads,
    min(load_day) FILTER (status = 'both') AS first_conflict,
    max(load_day) FILTER (status = 'both') AS last_conflict
FROM daily_statuses
GROUP BY hcpcs_code
HAVING conflict_loads > 0
