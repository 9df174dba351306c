WITH payable AS (SELECT hcpcs_code, load_day FROM daily_statuses WHERE status <> 'excluded'),
versions AS (
    SELECT DISTINCT ON (hcpcs_code, act_eff_day) hcpcs_code, act_eff_day, term_day, short_description
    FROM typed_anweb
    WHERE load_year IS NOT NULL AND act_eff_day IS NOT NULL
    ORDER BY hcpcs_code, act_eff_day, load_year DESC, term_day DESC NULLS LAST, short_description DESC NULLS LAST
)
SELECT
    payable.hcpcs_code, load_day,
    CASE WHEN act_eff_day IS NULL THEN 'unknown' WHEN term_day < load_day THEN 'ended' ELSE 'active' END AS state,
    act_eff_day AS act_eff_dt, term_day AS term_dt, short_description
FROM payable ASOF LEFT JOIN versions ON payable.hcpcs_code = versions.hcpcs_code AND load_day >= act_eff_day
