"""Marketing, finance and field force reports built on the fact tables."""
