"""Models that predict top-ten qualifying results and podium finishes."""
