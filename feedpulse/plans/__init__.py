"""Query plans: named queries over the feed's tables and the whole jobs built on them."""
