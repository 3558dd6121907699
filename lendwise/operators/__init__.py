"""DataFrame operators: column-generic building blocks of the loan jobs."""
