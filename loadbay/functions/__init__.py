"""Column expressions and lightweight codecs that run on executors."""
