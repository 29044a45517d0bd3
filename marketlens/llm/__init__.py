"""Corpus preparation for language-model training: de-duplication, language
identification, HTML extraction, web archives, mixing, tokenising, chat
formatting and vector search.  Nothing outside this package depends on it."""
