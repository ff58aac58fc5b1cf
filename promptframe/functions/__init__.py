"""Column expressions: text helpers, prompts, made-up names."""
