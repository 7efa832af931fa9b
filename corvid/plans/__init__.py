"""Jobs: each takes the session and the folder of raw tables and returns a DataFrame."""
