"""Product analytics for views, purchases and co-purchases."""
