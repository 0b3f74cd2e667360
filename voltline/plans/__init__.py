"""Jobs: landing, bronze, silver, reports and analytics over the input tables."""
