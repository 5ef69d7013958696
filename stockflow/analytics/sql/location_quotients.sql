-- uses: industry_stock_panel
WITH shares AS (
    SELECT id_municipio, secao, estoque,
           estoque / sum(estoque) OVER (PARTITION BY id_municipio) AS local_share,
           local_share / (sum(estoque) OVER (PARTITION BY secao) / sum(estoque) OVER ()) AS quotient
    FROM industry_stock_panel
    WHERE ano = 2024 AND mes = 10 AND estoque > 0 AND id_municipio IS NOT NULL AND secao IS NOT NULL
)
SELECT *, sum(local_share * local_share) OVER (PARTITION BY id_municipio) AS concentration
FROM shares
