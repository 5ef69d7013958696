-- Every signed movement with both readings of its wage.
-- uses: signed_movements, wage_readings
SELECT signed_movements.*, wage, wage_literal
FROM signed_movements LEFT JOIN wage_readings USING (salario)
