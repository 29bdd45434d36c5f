SELECT feature_id, area_code,
       CASE area_name
           WHEN 'Cambridgeshire and Peterborough' THEN 'ICS: Cambridge and Peterborough'
           WHEN 'Norfolk and Waveney Health and Care Partnership' THEN 'ICS: Norfolk and Waveney'
           WHEN 'Suffolk and North East Essex' THEN 'ICS: Suffolk and North East Essex'
           WHEN 'Bedfordshire, Luton and Milton Keynes' THEN 'ICS: BLMK'
           WHEN 'Hertfordshire and West Essex' THEN 'ICS: Herts and West Essex'
           ELSE area_name
       END AS name
FROM boundary_features
WHERE layer = 'ics'
