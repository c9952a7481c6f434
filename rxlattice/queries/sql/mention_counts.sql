SELECT atccode, count(*) AS n FROM ${mentions} GROUP BY atccode
