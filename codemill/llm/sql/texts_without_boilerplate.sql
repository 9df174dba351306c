WITH lines AS (
    SELECT doc_id, source, unnest(lines) AS line, unnest(range(len(lines))) AS place, host_pages
    FROM (
        SELECT *, string_split(text, chr(10)) AS lines, count(*) OVER (PARTITION BY source) AS host_pages FROM documents
    )
), counted AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, trimmed) AS n_pages
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS trimmed FROM lines)
), weighed AS (
    SELECT *, 100 * sum(frequent::INT * length(trimmed)) OVER page >= 80 * sum(length(trimmed)) OVER page AS is_copy
    FROM (SELECT *, n_pages >= 5 AND 50 * n_pages > host_pages AS frequent FROM counted)
    WINDOW page AS (PARTITION BY doc_id)
), recounted AS (
    SELECT *, n_pages - CASE WHEN n_copies >= 5 THEN n_copies - 1 ELSE 0 END AS n_originals
    FROM (
        SELECT *, count(DISTINCT CASE WHEN is_copy THEN doc_id END) OVER (PARTITION BY source, trimmed) AS n_copies
        FROM weighed
    )
), cleaned AS (
    SELECT
        doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') AS text,
        count(*) FILTER (dropped) AS n_dropped_lines
    FROM (SELECT *, trimmed <> '' AND n_originals >= 5 AND 50 * n_originals > host_pages AS dropped FROM recounted)
    GROUP BY doc_id
)
SELECT doc_id, source, cleaned.text, coalesce(n_dropped_lines, 0) AS n_dropped_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
