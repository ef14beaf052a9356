"""Named jobs: each reads the stored tables under a base folder and returns a DataFrame."""
