-- The rows that municipality and occupation effects are fitted to.
-- uses: waged_movements
SELECT id_municipio, ocupacao, ln(wage) AS log_wage
FROM waged_movements
WHERE feed <> 'exc' AND saldo_movimentacao = 1 AND wage > 0
  AND id_municipio IS NOT NULL AND ocupacao IS NOT NULL
