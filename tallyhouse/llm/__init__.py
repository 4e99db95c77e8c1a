"""Text preprocessing for LLMs: filtering, deduplication, tokenization, archiving and search.

Unless documented otherwise, all operators handle edge cases the same way:

- Null text is treated as empty, and text is never truncated.
- Ids may be null or duplicated. Every input row is processed, including duplicate rows.
- Empty input produces an empty result with the usual schema.
- Operators that add columns overwrite existing columns of the same name and preserve all others.
"""
