"""Reports for analysts: revenue, deliveries, reviews, customers, baskets and approximate summaries."""
