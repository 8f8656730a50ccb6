"""Reports on past training runs, from their step logs and test scores."""
