-- Person rows occurring two or more times, identical in every column.
SELECT *, count(*) AS copies
FROM person
GROUP BY ALL
HAVING count(*) >= 2
