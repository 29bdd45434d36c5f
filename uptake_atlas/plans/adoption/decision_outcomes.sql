-- uses: prepared_report
SELECT *, decisions / sum(decisions) OVER (PARTITION BY portfolio) AS share
FROM (
    SELECT portfolio,
           CASE WHEN contains(interest, 'Decision No') THEN 'no' WHEN contains(interest, ' Yes - ') THEN 'yes'
                ELSE 'unclear' END AS outcome,
           CASE WHEN contains(interest, ' - ') THEN substr(interest, strpos(interest, ' - ') + 3) ELSE '' END AS reason,
           count(*) AS decisions
    FROM prepared_report
    WHERE stage_number = 3
    GROUP BY ALL
)
