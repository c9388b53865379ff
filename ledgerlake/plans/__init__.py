"""Query jobs over a feed folder: each takes (spark, folder) and returns a DataFrame."""
