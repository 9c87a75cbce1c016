"""Training-data operators: near-duplicates, quality, toxicity, search, tokens, packing and page text."""
