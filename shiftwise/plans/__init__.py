"""Plans: jobs that read the stored tables, run operators and write results."""
