SELECT date, client_id, prop_id, amount::DOUBLE AS vente FROM ${lines_of_2019}
