WITH dated AS (
    SELECT
        hcpc_cd,
        CASE
            WHEN regexp_full_match(COLUMNS('hcpc_grp1_(.*)_dt'), '\d{4}-\d\d-\d\d') AND COLUMNS('hcpc_grp1_(.*)_dt') > '0001'
            THEN try_cast(COLUMNS('hcpc_grp1_(.*)_dt') AS DATE)
        END AS '\1_day'
    FROM final_asc_codes
    WHERE hcpc_cd IS NOT NULL AND hcpc_grp1_ind = 'Y'
),
spans AS (
    SELECT hcpc_cd, eff_day, coalesce(min(end_day), 'infinity') AS last_day
    FROM dated
    GROUP BY ALL
    HAVING eff_day <= last_day
),
marked AS (
    SELECT *, NOT EXISTS (
        FROM spans AS other
        WHERE other.hcpc_cd = spans.hcpc_cd AND other.eff_day < spans.eff_day AND other.last_day >= spans.eff_day - 1
    ) AS starts
    FROM spans
)
SELECT hcpc_cd, min(eff_day) AS period_begin, nullif(max(last_day), 'infinity') AS period_end, count(*) AS span_count
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY hcpc_cd ORDER BY eff_day) AS period_no FROM marked)
GROUP BY hcpc_cd, period_no
