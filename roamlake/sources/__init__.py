"""Reading inputs and stored layers, and writing partition-replacing sinks."""
