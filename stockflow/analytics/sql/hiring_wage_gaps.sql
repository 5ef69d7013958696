-- uses: paid_hires
WITH compared AS (
    SELECT *,
           avg(wage) FILTER (raca = 1 AND sexo = 1) OVER (PARTITION BY sigla_uf, ano) AS overall,
           avg(wage) FILTER (raca = 1 AND sexo = 1)
               OVER (PARTITION BY sigla_uf, ano, ocupacao, grau_instrucao) AS in_like_job
    FROM paid_hires WHERE raca BETWEEN 1 AND 5 AND sexo IN (1, 3)
)
SELECT sigla_uf, ano, raca, sexo, count(*) AS hires, avg(wage) / min(overall) AS raw_ratio,
       count(in_like_job) AS matched_hires,
       sum(wage) FILTER (in_like_job IS NOT NULL) / sum(in_like_job) AS matched_ratio
FROM compared
GROUP BY ALL
