-- The releases that the run of December 2024 needs.
-- uses: calendar
SELECT feed, ano_mes AS release_month, ano, mes,
       format('{}/{}/{}{}.7z', ano, ano_mes, upper(left(feed, 3)), ano_mes) AS path
FROM (SELECT *, unnest(['mov', 'fora', 'exc']) AS feed FROM calendar)
WHERE ano_mes BETWEEN 202201 AND 202410
