"""DataFrame-to-DataFrame operators of the study; each takes its keys and thresholds as arguments."""
