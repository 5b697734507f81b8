"""Data sources and storage: CSV exports, crawled API pages and the warehouse."""
