WITH lines AS (
    SELECT date_trunc('month', date)::DATE AS month, coalesce(amount, 0) AS amount,
           coalesce(types, []) AS types
    FROM ${lines_of_2019}
    LEFT JOIN (SELECT product_id, list(product_type) AS types FROM product_nomenclature GROUP BY ALL)
        ON product_id = prop_id
)
SELECT month, sum(amount)::DOUBLE AS ventes,
       sum(amount * (len(types) = 0)::INT)::DOUBLE AS ventes_unlisted,
       sum(amount * greatest(len(types) - 1, 0))::DOUBLE AS ventes_repeated,
       sum(amount * len([t FOR t IN types IF t = 'MEUBLE']))::DOUBLE AS ventes_meuble,
       sum(amount * len([t FOR t IN types IF t = 'DECO']))::DOUBLE AS ventes_deco,
       sum(amount * len([t FOR t IN types IF coalesce(t, '') NOT IN ('MEUBLE', 'DECO')]))::DOUBLE
           AS ventes_other
FROM lines
GROUP BY month
