SELECT *, count(*) AS copies FROM raw_anweb_codes GROUP BY ALL
