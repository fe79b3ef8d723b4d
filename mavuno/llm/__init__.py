"""Operations of a training-data pipeline: clean, deduplicate, tokenize and pack text at scale."""
