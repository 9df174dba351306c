SELECT hcpcs_code, short_description, cov, asc_grp, act_eff_day AS act_eff_dt, term_day AS term_dt
FROM typed_anweb
WHERE hcpcs_code IS NOT NULL AND load_year IS NOT NULL AND act_eff_day <= DATE '2018-07-01'
QUALIFY (term_day < DATE '2018-07-01') IS NOT TRUE AND 1 = row_number() OVER (
    PARTITION BY hcpcs_code
    ORDER BY act_eff_day DESC, load_year DESC, term_day DESC NULLS LAST,
        short_description DESC NULLS LAST, cov DESC NULLS LAST, asc_grp DESC NULLS LAST
)
