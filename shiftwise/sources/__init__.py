"""Sources: stored tables, landed CSV files and exported shares."""
