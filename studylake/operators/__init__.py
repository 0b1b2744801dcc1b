"""DataFrame transformations, ranging from payload parsing to graph algorithms."""
