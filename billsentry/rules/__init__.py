"""The five alert rules and the feed that combines them."""
