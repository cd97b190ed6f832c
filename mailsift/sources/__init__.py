"""Read feeds and tables with explicit schemas, and write results safely."""
