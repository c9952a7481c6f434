WITH raw AS ${raw_publications} SELECT * FROM ${cleaning}
