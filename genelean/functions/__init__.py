"""Column expressions for CSV text, gene names, scores and significance tests."""
