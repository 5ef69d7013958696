-- uses: counted_movements
WITH industries AS (
    SELECT id_municipio, secao, ano_mes // 100 AS ano, sum(admitido + demitido) AS net,
           sum(admitido - demitido) AS moves
    FROM counted_movements
    GROUP BY ALL
)
SELECT id_municipio // 10000 - (id_municipio % 10000 < 0)::INT AS state, ano,
       sum(net)::BIGINT AS saldo,
       sum(if(net > 0, net, 0))::BIGINT AS created, sum(if(net < 0, -net, 0))::BIGINT AS destroyed,
       created + destroyed - abs(saldo) AS excess_reallocation,
       sum(moves)::BIGINT - created - destroyed AS churn
FROM industries
GROUP BY state, ano
