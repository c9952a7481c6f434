SELECT * FROM ${upsert_article_revisions}
