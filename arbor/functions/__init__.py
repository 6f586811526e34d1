"""Column-level helpers: text normalisation, JSON value kinds, seeded picks."""
