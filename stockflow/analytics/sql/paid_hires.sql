-- The filed hires that have a valid month and a positive wage.
-- uses: waged_movements
SELECT *, ano_mes // 100 AS ano FROM waged_movements
WHERE feed IN ('mov', 'fora') AND saldo_movimentacao = 1 AND has_valid_month AND wage > 0
