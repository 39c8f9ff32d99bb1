"""Generic, skew-tolerant DataFrame operators with no posting-specific logic."""
