SELECT date, sum(amount)::DOUBLE AS ventes FROM ${lines_of_2019} GROUP BY date ORDER BY date
