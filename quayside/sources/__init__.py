"""Source data readers and the landing zone the sources are copied into."""
