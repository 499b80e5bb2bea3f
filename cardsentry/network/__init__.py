"""Graph-based fraud detection over client-client and card-terminal relationships."""
