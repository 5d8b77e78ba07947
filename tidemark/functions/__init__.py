"""Column-level functions: time handling, labels, collections and SQL registration."""
