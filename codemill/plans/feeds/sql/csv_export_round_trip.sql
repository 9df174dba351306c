SELECT nullif(COLUMNS(*), '') FROM raw_anweb_codes
