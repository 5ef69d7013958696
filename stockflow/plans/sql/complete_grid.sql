-- uses: literal_totals
WITH on_time AS (
    SELECT * EXCLUDE (feed, release_month, records) FROM literal_totals WHERE feed = 'mov'
),
absent AS (
    SELECT *
    FROM (SELECT DISTINCT ano_mes FROM on_time), (SELECT DISTINCT id_municipio FROM on_time),
         (SELECT DISTINCT grau_instrucao FROM on_time), (SELECT DISTINCT raca FROM on_time),
         (SELECT DISTINCT sexo FROM on_time), (SELECT DISTINCT movimentacao FROM on_time)
    EXCEPT
    SELECT * EXCLUDE (saldo_movimentacao, salario) FROM on_time
)
SELECT * FROM on_time
UNION ALL
SELECT *, 0, 0 FROM absent
