"""Raw table schemas, readers, the decline-code lookup and the raw store."""
