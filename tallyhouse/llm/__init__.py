"""Text preprocessing for LLM training: filtering, deduplication, tokenization and packing."""
