-- The quarterly data rows that are not blank, with their cells under the field names.
SELECT
    path, row_no, drop_month,
    code AS hcpcs_code, year(received_at)::INTEGER AS clndr_hcpcs_yr_num,
    cells[4] AS long_description, cells[5] AS short_description,
    cells[6] AS price1, cells[7] AS price2, cells[8] AS price3, cells[9] AS price4, cells[10] AS mult_pi,
    cells[11] AS cim1, cells[12] AS cim2, cells[13] AS cim3,
    cells[14] AS mcm1, cells[15] AS mcm2, cells[16] AS mcm3, cells[17] AS statute,
    cells[18] AS labcert1, cells[19] AS labcert2, cells[20] AS labcert3, cells[21] AS labcert4,
    cells[22] AS labcert5, cells[23] AS labcert6, cells[24] AS labcert7, cells[25] AS labcert8,
    cells[26] AS xref1, cells[27] AS xref2, cells[28] AS xref3, cells[29] AS xref4, cells[30] AS xref5,
    cells[31] AS cov, cells[32] AS asc_grp, replace(cells[33], '.0', '') AS asc_dt,
    cells[34] AS opps, cells[35] AS opps_pi, replace(cells[36], '.0', '') AS opps_dt,
    cells[37] AS procnote, cells[38] AS betos,
    cells[39] AS tos1, cells[40] AS tos2, cells[41] AS tos3, cells[42] AS tos4, cells[43] AS tos5,
    cells[44] AS anest_bu, replace(cells[45], '.0', '') AS add_dt, replace(cells[46], '.0', '') AS act_eff_dt,
    replace(cells[47], '.0', '') AS term_dt, cells[48] AS action_cd
FROM quarterly_rows
WHERE cells[1] IS NOT NULL OR list_count(cells[4:48]) > 0
