-- uses: paid_hires, calendar
WITH means AS (
    SELECT sigla_uf, secao, grau_instrucao, ano_mes, count(*) AS hires, avg(wage) AS mean_wage
    FROM paid_hires WHERE ano_mes BETWEEN 202201 AND 202410
    GROUP BY ALL
),
links AS (
    SELECT n.sigla_uf, n.ano_mes, count(*) AS strata,
           sum(o.hires * n.mean_wage) / sum(o.hires * o.mean_wage) AS link
    FROM means n
    JOIN means o
       ON n.sigla_uf IS NOT DISTINCT FROM o.sigla_uf
      AND n.secao IS NOT DISTINCT FROM o.secao
      AND n.grau_instrucao IS NOT DISTINCT FROM o.grau_instrucao
      AND o.ano_mes = n.ano_mes - if(n.ano_mes % 100 = 1, 89, 1)
    GROUP BY ALL
),
months AS (
    SELECT sigla_uf, ano_mes
    FROM (SELECT DISTINCT sigla_uf FROM means), calendar WHERE ano_mes BETWEEN 202201 AND 202410
)
SELECT m.*, coalesce(l.strata, 0) AS strata, coalesce(l.link, 1) AS link,
       100 * product(coalesce(l.link, 1)) OVER (PARTITION BY m.sigla_uf ORDER BY m.ano_mes)
           AS wage_index
FROM months m
LEFT JOIN links l ON m.sigla_uf IS NOT DISTINCT FROM l.sigla_uf AND m.ano_mes = l.ano_mes
