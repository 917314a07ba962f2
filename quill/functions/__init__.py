"""Column functions: text cleaning, tokens, lexicon scores, embeddings,
event formatting and hashing.  All but the embedding are built-in Spark
expressions and stay inside whole-stage code generation."""
