"""Preparing text for language-model training: sharding, tokens, quality, duplicates, packing, chats."""
