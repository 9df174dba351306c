-- Per year and full key, the entry that is published.
SELECT *
FROM list_entries
WHERE keyed
QUALIFY 1 = row_number() OVER (
    PARTITION BY load_year, hcpcs_code, hcpcs_description, hcpcs_group_begin_dt, added_to_file_date
    ORDER BY act_eff_dt DESC NULLS FIRST, hcpcs_group_end_dt DESC NULLS LAST, hcpcs_group DESC NULLS LAST
)
