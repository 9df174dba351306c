SELECT
    column_name, value, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) AS position
FROM raw_anweb_codes
UNPIVOT (value FOR column_name IN (price1, mult_pi, cov, asc_grp, betos, tos1, action_cd, add_dt, act_eff_dt, term_dt))
GROUP BY column_name, value
