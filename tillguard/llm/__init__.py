"""Text-corpus preparation: quality rules, de-duplication, filtering, mixing
and tokenization of document tables for model training."""
