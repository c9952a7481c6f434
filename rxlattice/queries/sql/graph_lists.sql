SELECT atccode, drug_position, unnest(['pubmed', 'clinical_trials']) AS source FROM ${dictionary}
