"""Data quality checks for input defects, the impact of cleaning, and the reliability of flow measures."""
