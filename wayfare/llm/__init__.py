"""Operators for preparing language-model training data: archives, near
duplicates, sharding, decontamination, toxicity, chat formatting, token
files, mixing, repeated passages and exact vector search."""
