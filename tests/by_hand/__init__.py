"""Edge-case tests for each job, using small inputs and manually calculated expected results."""
