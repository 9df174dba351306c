WITH quarterly AS (
    SELECT load_year, hcpcs_code, bool_or(asc_grp = 'YY') AS flagged
    FROM typed_anweb
    WHERE hcpcs_code IS NOT NULL
    GROUP BY ALL
),
monthly AS (
    SELECT
        year(added_to_file_date)::INTEGER AS load_year, hcpcs_code,
        bool_or(hcpcs_asc_excluded = 'N') AS payable, bool_or(hcpcs_asc_excluded = 'Y') AS excluded
    FROM raw_asc_codes
    WHERE hcpcs_code IS NOT NULL
    GROUP BY ALL
)
SELECT
    load_year, hcpcs_code,
    CASE
        WHEN flagged AND excluded THEN 'flagged_but_excluded'
        WHEN flagged THEN 'flagged_not_listed'
        WHEN quarterly.hcpcs_code IS NOT NULL THEN 'payable_not_flagged'
        ELSE 'payable_unknown'
    END AS finding
FROM quarterly FULL JOIN monthly USING (load_year, hcpcs_code)
WHERE (flagged IS TRUE) <> (payable IS TRUE)
    AND load_year IN (SELECT load_year FROM quarterly INTERSECT SELECT load_year FROM monthly)
