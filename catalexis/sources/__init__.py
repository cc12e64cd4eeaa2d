"""Input tables, their schemas, catalogue cleaning and curated lists."""
