-- The texts of `texts` that start with a date which prints back exactly as it was written.
SELECT DISTINCT text, day::DATE AS day
FROM (SELECT text, try_strptime(left(text, 10), ['%Y-%m-%d', '%d/%m/%Y']) AS day FROM texts)
WHERE year(day) > 0 AND left(text, 10) IN (strftime(day, '%Y-%m-%d'), strftime(day, '%d/%m/%Y'))
