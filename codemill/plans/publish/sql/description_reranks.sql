SELECT *, rank() OVER (PARTITION BY hcpcs_code ORDER BY rnk1) AS rnk
FROM (
    SELECT DISTINCT
        hcpcs_code, hcpcs_description,
        rank() OVER (PARTITION BY hcpcs_code ORDER BY load_year DESC, act_eff_dt DESC NULLS FIRST) AS rnk1
    FROM list_entries
)
