"""DataFrame transformations. Each processes all banks in a single query plan."""
