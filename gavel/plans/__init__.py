"""Plans: the reminder jobs end to end, from tables and state to a committed run."""
