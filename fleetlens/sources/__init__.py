"""Reading the feeds and raw feed lines, and writing curated tables and files."""
