"""Table loading, landed response pages, topic messages and sinks."""
