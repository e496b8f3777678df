"""Compositions of the operators: the study preset and one job per report."""
