"""Key columns for sites, posts, sessions and page views.

Post, session and page view IDs are only unique within a site, so each composite key starts with the site column.
"""

SITE = "property_name"
POST_KEY = [SITE, "wp_post_id"]
SESSION_KEY = [SITE, "session_id"]
PAGE_VIEW_KEY = [SITE, "page_view_id"]
