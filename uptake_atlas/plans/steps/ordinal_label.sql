-- uses: prepared_report, organisation_view
SELECT row_seq, stage_label,
       ['0 - No Information', '1 - Knowledge', '2 - Interest', '3 - Decision: No', '3.1 - Decision:Yes',
        '4 - Implementation', '5 - Adoption', '6 - Spread'][view_stage + 1] AS view_label
FROM prepared_report JOIN organisation_view USING (row_seq)
