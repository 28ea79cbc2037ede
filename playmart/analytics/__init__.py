"""Reports built on the staging tables: session repair, engagement, gameplay and sketches."""
