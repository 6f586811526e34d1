"""Writers: JSON Lines folders and bulk loads into a search index."""
