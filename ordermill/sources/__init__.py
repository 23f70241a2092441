"""Readers for the shop database, CSV deliveries, catalog workbooks and directories of Parquet tables."""
