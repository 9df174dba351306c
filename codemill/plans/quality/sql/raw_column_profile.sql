SELECT
    column_name,
    count(*) FILTER (is_row AND cell IS NULL) AS null_count,
    count(cell) - count(value) AS placeholder_count,
    count(DISTINCT value) AS distinct_count,
    min(length(value))::INTEGER AS min_length,
    max(length(value))::INTEGER AS max_length,
    count(*) FILTER (regexp_full_match(value, '[0-9]+')) AS digit_count,
    count(try_cast(value AS DATE)) FILTER (regexp_full_match(value, '\d{4}-\d\d-\d\d') AND value > '0001') AS date_count
FROM (
    SELECT *, if(cell IN ('', 'nan', 'nan--'), NULL, cell) AS value
    -- The added row, which is not counted, keeps the columns of an empty table in the profile.
    FROM (SELECT true AS is_row, * FROM raw_anweb_codes UNION ALL BY NAME SELECT false AS is_row)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (is_row))))
)
GROUP BY column_name
