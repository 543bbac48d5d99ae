-- Events on articles.
SELECT * FROM ${events_with_metadata}
WHERE post_type NOT IN ('page', 'hub-page', 'promo_grid', 'contest', 'content_module')
