-- uses: stock_panel_national
WITH breakdowns AS (
    SELECT ano, mes, grouping(grau_instrucao, raca, sexo)::INT AS totalled,
           grau_instrucao, raca, sexo, sum(admitido)::BIGINT AS admitido,
           sum(demitido)::BIGINT AS demitido, sum(estoque)::BIGINT AS estoque
    FROM stock_panel_national
    GROUP BY ano, mes, CUBE (grau_instrucao, raca, sexo)
)
SELECT breakdowns.*, estoque / nullif(everyone, 0) AS stock_share
FROM breakdowns
JOIN (SELECT ano, mes, sum(estoque) AS everyone FROM stock_panel_national GROUP BY ALL)
     USING (ano, mes)
