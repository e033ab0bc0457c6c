"""Multi-step plans: factor tables, analytics, lake maintenance, refreshes."""
