-- uses: literal_totals
WITH on_time AS (SELECT * FROM literal_totals WHERE feed = 'mov'),
judged AS (
    SELECT *, CASE
        WHEN NOT EXISTS (FROM on_time m WHERE m.ano_mes IS NOT DISTINCT FROM c.ano_mes)
            THEN 'ano_mes'
        WHEN NOT EXISTS (FROM on_time m WHERE m.id_municipio IS NOT DISTINCT FROM c.id_municipio)
            THEN 'id_municipio'
        WHEN NOT EXISTS (FROM on_time m
                         WHERE m.grau_instrucao IS NOT DISTINCT FROM c.grau_instrucao)
            THEN 'grau_instrucao'
        WHEN NOT EXISTS (FROM on_time m WHERE m.raca IS NOT DISTINCT FROM c.raca)
            THEN 'raca'
        WHEN NOT EXISTS (FROM on_time m WHERE m.sexo IS NOT DISTINCT FROM c.sexo)
            THEN 'sexo'
        WHEN NOT EXISTS (FROM on_time m WHERE m.movimentacao IS NOT DISTINCT FROM c.movimentacao)
            THEN 'movimentacao'
        END AS reason
    FROM literal_totals c WHERE feed <> 'mov'
)
SELECT feed, ano_mes, reason, sum(records)::BIGINT AS records,
       sum(saldo_movimentacao)::BIGINT AS saldo_movimentacao
FROM judged WHERE reason IS NOT NULL
GROUP BY ALL
