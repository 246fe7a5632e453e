"""Publisher and Structured Streaming consumers for the order topic."""
