-- uses: combined_report
SELECT row_seq, replace(COLUMNS(* EXCLUDE (row_seq)), 'STP: ', 'ICS: ') FROM combined_report
