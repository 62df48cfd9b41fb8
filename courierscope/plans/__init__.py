"""Named jobs. Each takes a session and a folder of stored tables and returns a DataFrame."""
