"""DataFrame operators for popularity, proximity and clustering."""
