-- uses: reconcile_feeds_literal
SELECT *, admitido + demitido AS saldo
FROM (
    SELECT try_cast(substr(ano_mes::VARCHAR, 1, 4) AS INT) AS ano,
           try_cast(substr(ano_mes::VARCHAR, 5, 2) AS INT) AS mes,
           id_municipio, grau_instrucao, raca, sexo,
           sum(if(movimentacao = 'Admitido', saldo, 0))::BIGINT AS admitido,
           sum(if(movimentacao = 'Demitido', saldo, 0))::BIGINT AS demitido
    FROM reconcile_feeds_literal
    WHERE grau_instrucao <> 80
    GROUP BY ALL
)
