"""Reports about teams, games and drives."""
