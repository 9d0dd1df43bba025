"""Readers and writers for exports, CSV deliveries, databases, the catalog and the table store."""
