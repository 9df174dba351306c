WITH texts AS (
    SELECT *, unnest(words) AS word
    FROM (
        SELECT *, list_distinct([lower(word) FOR word IN regexp_extract_all(text, '[A-Za-z0-9]+')]) AS words
        FROM (
            SELECT NULL AS code, descriptor AS text FROM raw_descriptors WHERE coalesce(hcpc, '') = ''
            UNION
            SELECT hcpcs_code, short_description FROM raw_anweb_codes WHERE regexp_full_match(hcpcs_code, '[A-Z0-9]{5}')
        )
    )
),
scored AS (
    SELECT
        uncoded.text AS descriptor, coded.code AS hcpcs_code, coded.text AS short_description,
        count(*) / (max(len(uncoded.words) + len(coded.words)) - count(*)) AS similarity
    FROM texts AS uncoded JOIN texts AS coded USING (word)
    WHERE uncoded.code IS NULL AND coded.code IS NOT NULL
    GROUP BY ALL
)
SELECT DISTINCT ON (descriptor) *
FROM scored
WHERE similarity >= 3 / 5
ORDER BY descriptor, similarity DESC, hcpcs_code, short_description
