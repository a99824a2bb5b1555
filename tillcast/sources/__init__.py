"""Readers and writers: raw exports, deliveries, the cleaned dataset, reports and upserted tables."""
