"""Data sources and sinks: staging, feeds, databases and the warehouse directory."""
