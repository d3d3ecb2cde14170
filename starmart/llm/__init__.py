"""Operators that prepare text corpora for language-model training: language identification,
near-duplicate and repeated-passage removal, licence and fingerprint scans, tokenisation, packing,
chat formatting, page extraction and exact vector search."""
