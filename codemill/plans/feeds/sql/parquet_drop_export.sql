WITH stored AS (
    SELECT *, coalesce(strftime(added_to_file_date, '%Y-%m'), 'unknown') AS load_month FROM raw_asc_codes
),
newest AS (SELECT max(load_month) FROM stored WHERE load_month <> 'unknown')
SELECT DISTINCT * FROM stored WHERE load_month = (FROM newest)
UNION ALL
SELECT * FROM stored WHERE load_month IS DISTINCT FROM (FROM newest)
