WITH codes AS (
    SELECT min(add_day) AS added, max(term_day) AS ended, coalesce(max(betos), 'none') AS service_class
    FROM typed_anweb
    WHERE hcpcs_code IS NOT NULL
    GROUP BY hcpcs_code
)
SELECT
    calendar_year, service_class,
    count(*) FILTER (year(added) = calendar_year) AS codes_added,
    count(*) FILTER (year(ended) = calendar_year) AS codes_ended,
    count(*) FILTER (make_date(calendar_year, 12, 31) BETWEEN added AND coalesce(ended, 'infinity')) AS codes_in_force
FROM (SELECT unnest(generate_series(2011, 2020))::INTEGER AS calendar_year)
LEFT JOIN codes ON added IS NOT NULL
GROUP BY calendar_year, ROLLUP (service_class)
HAVING count(added) > 0 OR grouping(service_class) = 1
