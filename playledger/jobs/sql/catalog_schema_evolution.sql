SELECT g.* EXCLUDE (genres, platforms), w.reviews_count, w.tba
FROM {{catalog_ingest}} g
LEFT JOIN {{crawl_winners}} w USING (id)
