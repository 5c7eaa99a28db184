"""Models trained on past seasons, persisted, and used to score the current season."""
