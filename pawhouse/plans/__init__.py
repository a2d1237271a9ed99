"""Query plans: dimensions, fact, marts, quality checks, reports and whole loads."""
