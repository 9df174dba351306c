-- The days on which addenda were loaded, each with its neighbours.
SELECT
    load_day,
    row_number() OVER in_order AS load_no,
    lag(load_day) OVER in_order AS previous_day,
    lead(load_day) OVER in_order AS next_day
FROM (SELECT DISTINCT load_day FROM daily_statuses)
WINDOW in_order AS (ORDER BY load_day)
