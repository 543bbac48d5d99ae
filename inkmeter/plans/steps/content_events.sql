-- Events with a post and an address.
SELECT * FROM client_events WHERE wp_post_id <> 0 AND url <> ''
