"""Column expressions for tokens, markup, emoji, logits, metric formulas and model names."""
