-- The months from December 2021 to November 2024.
SELECT m::INT AS ano_mes, (m // 100)::INT AS ano, (m % 100)::INT AS mes
FROM range(202112, 202412) AS numbers(m)
WHERE m % 100 BETWEEN 1 AND 12
