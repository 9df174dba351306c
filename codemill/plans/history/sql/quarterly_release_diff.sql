WITH lines AS (
    SELECT DISTINCT
        drop_month, dense_rank() OVER (ORDER BY drop_month) AS drop_no, hcpcs_code,
        to_json([*COLUMNS(* EXCLUDE (path, row_no, drop_month, hcpcs_code, clndr_hcpcs_yr_num))]) AS content
    FROM quarterly_fields
    WHERE drop_month IS NOT NULL AND length(hcpcs_code) = 5
),
drops AS (
    SELECT drop_no, drop_month, lag(drop_month) OVER (ORDER BY drop_no) AS previous_month
    FROM (SELECT DISTINCT drop_no, drop_month FROM lines)
),
compared AS (
    SELECT
        drop_no, hcpcs_code,
        CASE WHEN count(earlier) = 0 THEN 'added' WHEN count(later) = 0 THEN 'removed' ELSE 'changed' END AS change,
        count(*) - count(earlier) AS tuples_added,
        count(*) - count(later) AS tuples_removed
    FROM (SELECT drop_no, hcpcs_code, content, true AS later FROM lines)
    FULL JOIN (SELECT drop_no + 1 AS drop_no, hcpcs_code, content, true AS earlier FROM lines)
        USING (drop_no, hcpcs_code, content)
    GROUP BY drop_no, hcpcs_code
)
SELECT * EXCLUDE (drop_no)
FROM drops JOIN compared USING (drop_no)
WHERE previous_month IS NOT NULL AND tuples_added + tuples_removed > 0
