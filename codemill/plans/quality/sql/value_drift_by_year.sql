WITH shares AS (
    SELECT
        column_name, value, load_year,
        count(*) / sum(count(*)) OVER (PARTITION BY column_name, load_year) AS share,
        dense_rank() OVER (ORDER BY load_year) AS year_no
    FROM typed_anweb
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (price1, mult_pi, cov, asc_grp, betos, tos1, action_cd))
    WHERE load_year IS NOT NULL
    GROUP BY column_name, value, load_year
)
SELECT
    coalesce(later.column_name, earlier.column_name) AS column_name,
    max(later.load_year) AS load_year,
    max(earlier.load_year) AS previous_year,
    sum(abs(coalesce(later.share, 0) - coalesce(earlier.share, 0))) / 2 AS distance,
    count(*) - count(earlier.share) AS new_values,
    count(*) - count(later.share) AS gone_values
FROM shares AS later FULL JOIN shares AS earlier
    ON later.column_name = earlier.column_name
    AND later.value IS NOT DISTINCT FROM earlier.value
    AND later.year_no = earlier.year_no + 1
GROUP BY 1, coalesce(later.year_no, earlier.year_no + 1)
HAVING count(later.share) > 0 AND count(earlier.share) > 0
