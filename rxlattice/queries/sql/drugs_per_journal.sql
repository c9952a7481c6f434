SELECT journal, count(DISTINCT atccode) AS n_drugs FROM ${mentions} GROUP BY journal
