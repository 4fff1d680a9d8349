"""Column expressions: text cleaning, host keys and CPU speed parsing."""
