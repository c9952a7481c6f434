SELECT *, prod_price::DECIMAL(29, 2) * prod_qty AS amount FROM transaction_lines WHERE year(date) = 2019
