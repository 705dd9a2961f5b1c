"""Generic DataFrame operators: change logs, upsert diffs, running values, cumulative windows, ids."""
