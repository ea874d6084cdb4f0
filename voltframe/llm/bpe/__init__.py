"""Byte-level BPE: encode texts to token IDs by shuffling their distinct words, and decode with a broadcast join."""
