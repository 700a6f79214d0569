"""Jobs: each takes a session and a warehouse export folder and returns a DataFrame."""
