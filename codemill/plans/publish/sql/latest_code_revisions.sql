SELECT DISTINCT * EXCLUDE (load_year, asc_day, opps_day, add_day, act_eff_day, term_day)
FROM typed_anweb
WHERE hcpcs_code IS NOT NULL AND load_year IS NOT NULL AND act_eff_day IS NOT NULL
QUALIFY rank() OVER (PARTITION BY hcpcs_code ORDER BY load_year DESC, act_eff_day DESC) = 1
