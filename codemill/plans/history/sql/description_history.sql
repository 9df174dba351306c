WITH by_day AS (
    SELECT hcpcs_code, act_eff_day, last(short_description ORDER BY load_year, short_description) AS short_description
    FROM typed_anweb
    WHERE hcpcs_code IS NOT NULL AND short_description IS NOT NULL AND load_year IS NOT NULL AND act_eff_day IS NOT NULL
    GROUP BY hcpcs_code, act_eff_day
),
changes AS (
    FROM by_day
    QUALIFY short_description IS DISTINCT FROM lag(short_description) OVER (PARTITION BY hcpcs_code ORDER BY act_eff_day)
)
SELECT
    hcpcs_code, (row_number() OVER in_order)::INTEGER AS version_no, short_description,
    act_eff_day AS valid_from, lead(act_eff_day) OVER in_order - 1 AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY hcpcs_code ORDER BY act_eff_day)
