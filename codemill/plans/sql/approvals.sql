-- The approval periods that a publish in 2019 offers to the surgery-center table.
SELECT DISTINCT hcpcs_code AS hcpc_cd, 'Y' AS hcpc_grp1_ind, asc_dt AS hcpc_grp1_eff_dt, term_dt AS hcpc_grp1_end_dt
FROM typed_anweb
WHERE asc_grp = 'YY' AND load_year >= 2013
