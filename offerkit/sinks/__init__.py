"""Outputs: the offers table as atomic snapshots, text exports and a JDBC publisher."""
