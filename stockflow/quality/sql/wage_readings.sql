WITH texts AS (
    SELECT salario, count(*) AS records,
           replace(replace(salario, '.', ''), ',', '.') AS with_point,
           regexp_replace(salario, '[.,]', '', 'g') AS bare
    FROM movements
    GROUP BY salario
),
readings AS (
    SELECT salario, records,
           CASE WHEN regexp_full_match(salario, '-?(\d*|\d{1,3}(\.\d{3})+)(,\d+)?')
                 AND regexp_matches(salario, '\d')
                THEN try_cast(with_point AS DECIMAL(38, 2)) END AS amount,
           CASE WHEN regexp_full_match(bare, ' *[+-]?\d+ *')
                THEN try_cast(bare AS DECIMAL(30, 0)) * 0.01 END AS literal_amount
    FROM texts
)
SELECT salario, records,
       if(abs(amount) < 1000000000000, amount, NULL)::DECIMAL(18, 2) AS wage,
       if(abs(literal_amount) < 1000000000000, literal_amount, NULL)::DECIMAL(18, 2)
           AS wage_literal,
       wage IS DISTINCT FROM wage_literal AS differs
FROM readings
