-- Harm score per accident: 3 per death, 2 per serious injury, 1 per other injury.
SELECT accident_no, 3 * no_persons_killed + 2 * no_persons_inj_2 + no_persons_inj_3 AS severity_index
FROM accident
