-- The movements that move the national panel of December 2024.
-- uses: waged_movements
SELECT * FROM waged_movements
WHERE release_month BETWEEN 202201 AND 202410
  AND has_valid_month AND ano_mes BETWEEN 202201 AND 202410
  AND grau_instrucao <> 80
