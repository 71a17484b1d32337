"""Column expressions shared by the operators: tokenizers and message codecs."""
