"""DataFrame building blocks: vendor time series and skew-tolerant relational operators."""
