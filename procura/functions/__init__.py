"""Column expressions: every cleaning, typing, keying and scoring rule as a
built-in Spark expression, so whole-stage code generation covers them."""
