WITH RECURSIVE successors AS (
    SELECT hcpcs_code, last(xref1 ORDER BY load_year NULLS FIRST, act_eff_day NULLS FIRST, xref1) AS successor
    FROM typed_anweb
    WHERE hcpcs_code <> '' AND xref1 <> ''
    GROUP BY hcpcs_code
),
-- Walking backwards from the ends never enters a circle.
walks AS (
    SELECT hcpcs_code, successor AS final_code, 1 AS hops
    FROM successors
    WHERE successor NOT IN (SELECT hcpcs_code FROM successors)
    UNION ALL
    SELECT successors.hcpcs_code, final_code, hops + 1 FROM successors JOIN walks ON successor = walks.hcpcs_code
)
SELECT
    *,
    CASE
        WHEN final_code IS NULL THEN 'circular'
        WHEN final_code IN (SELECT hcpcs_code FROM raw_anweb_codes) THEN 'resolved'
        ELSE 'dangling'
    END AS outcome
FROM successors LEFT JOIN walks USING (hcpcs_code)
