"""Data quality and reconciliation checks for tables and exports."""
