"""Storage of a tokenized corpus as bit-packed binary shards."""
