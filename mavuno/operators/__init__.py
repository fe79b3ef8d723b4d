"""DataFrame building blocks: filters, latest versions, exact medians, ranking."""
