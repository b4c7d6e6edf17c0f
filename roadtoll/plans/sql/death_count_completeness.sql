-- Deaths known at each age of the crashes, rebuilt from the messages received by then.
WITH cohort AS (
    SELECT accident_no, no_persons_killed AS own, CAST(TRY_CAST(accident_date AS DATE) AS TIMESTAMP) AS crashed FROM accident
    WHERE regexp_full_match(accident_date, '\d{4}-\d{2}-\d{2}')
      AND CAST(TRY_CAST(accident_date AS DATE) AS TIMESTAMP) + INTERVAL 720 DAY <= (SELECT max(received_at) FROM accident_revision)
), ages AS (
    SELECT CAST(range AS INTEGER) AS age_days FROM range(0, 721, 30)
), held AS (
    SELECT age_days, c.accident_no, any_value(own) AS own, arg_max(op, (revised_at, update_id)) AS op, max(struct_pack(a := revised_at, b := update_id, k := no_persons_killed)).k AS killed
    FROM ages, cohort c LEFT JOIN accident_revision r ON r.accident_no = c.accident_no AND r.received_at <= c.crashed + to_days(age_days)
    GROUP BY age_days, c.accident_no
), latest AS (
    SELECT c.accident_no, any_value(own) AS own, arg_max(op, (revised_at, update_id)) AS op, max(struct_pack(a := revised_at, b := update_id, k := no_persons_killed)).k AS killed
    FROM cohort c LEFT JOIN accident_revision r ON r.accident_no = c.accident_no GROUP BY c.accident_no
), final AS (
    SELECT CAST(coalesce(sum(coalesce(killed, own)) FILTER (WHERE op IS DISTINCT FROM 'D'), 0) AS BIGINT) AS killed_final FROM latest
), known AS (
    SELECT age_days, CAST(sum(coalesce(killed, own)) FILTER (WHERE op IS DISTINCT FROM 'D') AS BIGINT) AS killed_known FROM held GROUP BY age_days
)
SELECT age_days, (SELECT count(*) FROM cohort) AS accidents, coalesce(killed_known, 0) AS killed_known, killed_final,
       CASE WHEN killed_final > 0 THEN coalesce(killed_known, 0) / killed_final END AS completeness
FROM ages LEFT JOIN known USING (age_days), final
