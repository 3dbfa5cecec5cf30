"""Checks for issues the build tolerates: dropped rows, invalid values, duplicates and conflicts."""
