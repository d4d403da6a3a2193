"""Column expressions for week bins, dates and times, speeds and delimited text."""
