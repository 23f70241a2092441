"""Data quality assertions, source reconciliation, and audits of loads, rejected rows and the catalog."""
