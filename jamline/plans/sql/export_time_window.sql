SELECT concat_ws(
    ' ', CASE WHEN is_jam(v, mv, 0.55) THEN 0 ELSE 1 END,
    '1:' || hour(t), '2:' || copied(velocity), '3:' || copied(completeness), '4:' || copied(latitude)
) AS line
FROM examples(readings, max_velocities)
WHERE t BETWEEN TIMESTAMP '2012-02-29 18:00:00' AND TIMESTAMP '2013-10-27 02:30:00'
