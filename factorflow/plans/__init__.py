"""Stage wiring: the pipeline from landed files to the performance summary, and one job per report."""
