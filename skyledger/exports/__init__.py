"""Export warehouse facts to files as a wide table, or to a relational database."""
