"""Multi-step jobs that a team runs against its own stages and databases."""
