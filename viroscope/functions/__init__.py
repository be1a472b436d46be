"""Column expressions: cleaning of text cells and the scalar rules of the analyses."""
