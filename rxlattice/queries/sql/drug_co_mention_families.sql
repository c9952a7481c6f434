WITH RECURSIVE links AS MATERIALIZED (
    SELECT a, b FROM ${co_mention_links} WHERE 20 * n_together >= greatest(n_a, n_b)
),
reached AS (
    SELECT atccode, atccode AS other FROM ${mention_counts}
    UNION
    SELECT atccode, b FROM reached JOIN links ON other = a
)
SELECT atccode, min(other) AS family, count(*) AS family_size FROM reached GROUP BY atccode
