"""Dashboard pages and analyses. Each takes the log as stored and returns a DataFrame."""
