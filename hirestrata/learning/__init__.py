"""Models that infer values not covered by keyword rules or stated salaries."""
