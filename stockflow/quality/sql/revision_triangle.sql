-- uses: signed_movements
WITH revisions AS (
    SELECT sigla_uf, ano_mes, release_month,
           (release_month // 100 - ano_mes // 100) * 12 + release_month % 100 - ano_mes % 100
               AS age_months,
           sum(admitido + demitido)::BIGINT AS revision
    FROM signed_movements WHERE has_valid_month
    GROUP BY ALL
)
SELECT *, (sum(revision) OVER releases)::BIGINT AS known_balance,
       coalesce(sum(revision) OVER (releases ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING),
                0)::BIGINT AS still_to_come
FROM revisions
WINDOW releases AS (PARTITION BY sigla_uf, ano_mes ORDER BY release_month)
