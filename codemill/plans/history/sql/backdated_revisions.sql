SELECT *, first_year - due_year AS years_late
FROM (
    SELECT DISTINCT
        hcpcs_code, act_eff_day AS act_eff_dt,
        greatest(year(act_eff_day), min(load_year) OVER (PARTITION BY hcpcs_code))::INTEGER AS due_year,
        min(load_year) OVER (PARTITION BY hcpcs_code, act_eff_day) AS first_year
    FROM typed_anweb
    WHERE hcpcs_code IS NOT NULL AND load_year IS NOT NULL AND act_eff_day IS NOT NULL
)
WHERE first_year > due_year
