SELECT *, if(problem = 'ended', (SELECT max(term_day) FROM typed_anweb WHERE hcpcs_code = target_code), NULL) AS target_term_dt
FROM (
    SELECT
        code_links.*,
        CASE
            WHEN code_links.hcpcs_code = target_code THEN 'self'
            WHEN known.hcpcs_code IS NULL THEN 'unknown'
            WHEN last_day < DATE '2019-10-15' THEN 'ended'
        END AS problem
    FROM code_links
    LEFT JOIN (SELECT hcpcs_code, max(term_day) AS last_day FROM typed_anweb GROUP BY ALL) AS known
        ON known.hcpcs_code = target_code
)
WHERE problem IS NOT NULL
