SELECT date,
       (sum(amount) FILTER (received_at < '2019-07-01'))::DOUBLE AS ventes_before,
       sum(amount)::DOUBLE AS ventes,
       CASE WHEN min(received_at) >= '2019-07-01' THEN 'inserted'
            WHEN max(received_at) < '2019-07-01' THEN 'untouched'
            ELSE 'restated' END AS change
FROM ${lines_of_2019}
GROUP BY date
