-- Each approval period with the dates of its code's last edited addenda row.
SELECT *, true AS offered
FROM approvals
LEFT JOIN (
    SELECT DISTINCT ON (hcpcs_code) hcpcs_code AS hcpc_cd, hcpcs_asc_excluded_dt, last_edit_date
    FROM raw_asc_codes
    ORDER BY hcpcs_code, last_edit_date DESC NULLS LAST, hcpcs_asc_excluded_dt DESC NULLS LAST
) USING (hcpc_cd)
