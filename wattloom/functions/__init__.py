"""Column expressions for time conversion, timestamp parsing, the market calendar and model terms."""
