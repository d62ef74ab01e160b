"""DataFrame transformations for building and analysing the episode and viewer graph."""
