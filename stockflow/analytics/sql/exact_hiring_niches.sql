-- The hires of every pair of municipality and occupation.
SELECT id_municipio, ocupacao, count(*) AS hires
FROM movements
WHERE feed <> 'exc' AND saldo_movimentacao = 1 AND id_municipio IS NOT NULL AND ocupacao IS NOT NULL
GROUP BY ALL
