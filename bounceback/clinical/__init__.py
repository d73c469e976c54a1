"""Cohorts, readmission labels and features derived from the hospital data warehouse."""
