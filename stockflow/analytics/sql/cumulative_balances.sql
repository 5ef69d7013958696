-- uses: counted_movements, calendar
WITH balances AS (
    SELECT id_municipio, ano_mes AS booked, sum(admitido + demitido) AS amount
    FROM counted_movements
    GROUP BY ALL
)
SELECT id_municipio, ano, mes,
       sum(if(booked = ano_mes, amount, 0))::BIGINT AS saldo,
       sum(if(booked BETWEEN ano * 100 AND ano_mes, amount, 0))::BIGINT AS saldo_year,
       if(ano_mes >= 202212, sum(if(booked BETWEEN ano_mes - 99 AND ano_mes, amount, 0)),
          NULL)::BIGINT AS saldo_12_months
FROM balances, calendar
WHERE ano_mes BETWEEN 202201 AND 202410
GROUP BY id_municipio, ano, mes, ano_mes
