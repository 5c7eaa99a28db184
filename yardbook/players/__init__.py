"""Player-level reports."""
