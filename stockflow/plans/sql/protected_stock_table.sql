-- uses: stock_panel_national
WITH cells AS (
    SELECT id_municipio, grau_instrucao, raca, sexo, estoque
    FROM stock_panel_national WHERE ano = 2024 AND mes = 10
),
-- The sizes up to which a municipality with a small cell could withhold its cells.
cuts AS (
    SELECT cut.id_municipio, greatest(abs(cut.estoque), 4) AS up_to,
           max(other.estoque) - min(other.estoque) >= 3 AS is_enough
    FROM cells AS cut JOIN cells AS other
      ON other.id_municipio IS NOT DISTINCT FROM cut.id_municipio
     AND abs(other.estoque) BETWEEN 1 AND greatest(abs(cut.estoque), 4)
    GROUP BY ALL HAVING min(abs(other.estoque)) <= 4
),
judged AS (
    SELECT cells.*, coalesce(exposed, false) AS exposed,
           coalesce(estoque <> 0 AND (exposed OR abs(estoque) <= up_to), false) AS withheld
    FROM cells LEFT JOIN (
        SELECT id_municipio, min(up_to) FILTER (is_enough) AS up_to,
               NOT bool_or(is_enough) AS exposed
        FROM cuts GROUP BY ALL
    ) AS chosen ON chosen.id_municipio IS NOT DISTINCT FROM cells.id_municipio
),
both_levels AS (
    SELECT 'cell' AS level, * EXCLUDE (exposed) FROM judged
    UNION ALL
    SELECT 'municipality', id_municipio, NULL, NULL, NULL, sum(estoque)::BIGINT,
           bool_or(exposed) OR abs(sum(estoque)) BETWEEN 1 AND 4
    FROM judged GROUP BY id_municipio
)
SELECT * REPLACE (if(withheld, NULL, estoque) AS estoque) FROM both_levels
