"""Risk indicators and statistics, computed for all entities at once from the staged returns."""
