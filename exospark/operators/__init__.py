"""DataFrame-to-DataFrame transformations. Operators do not read or write user files."""
