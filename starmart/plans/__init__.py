"""Plans: the star of one load, the reports over it, and the runnable jobs."""
