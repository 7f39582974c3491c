"""Plans: star-schema builders, the warehouse jobs, reports and record analytics."""
