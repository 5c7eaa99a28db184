"""Roster archives, roster history and player identity resolution."""
