"""Jobs that validate delivered shards, load them into typed tables and maintain those tables."""
