-- uses: industry_stock_panel
WITH stocks AS (
    SELECT id_municipio, secao, sum(estoque) FILTER (ano = 2021) AS opening,
           sum(estoque) FILTER (ano = 2024 AND mes = 10) AS closing
    FROM industry_stock_panel
    GROUP BY ALL
),
rates AS (
    SELECT *,
           coalesce(sum(closing - opening) OVER () / nullif(sum(opening) OVER (), 0), 0)
               AS country_rate,
           coalesce(sum(closing - opening) OVER section / nullif(sum(opening) OVER section, 0), 0)
               AS section_rate
    FROM stocks
    WINDOW section AS (PARTITION BY secao)
)
SELECT id_municipio, sum(opening)::BIGINT AS opening_stock, sum(closing)::BIGINT AS closing_stock,
       sum(opening * country_rate) AS national_effect,
       sum(opening * (section_rate - country_rate)) AS mix_effect,
       closing_stock - opening_stock - national_effect - mix_effect AS local_effect
FROM rates
GROUP BY id_municipio
