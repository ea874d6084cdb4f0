"""Lazy DataFrame transformations that build daily features from raw feeds.

Raw rows are deduplicated and aggregated per series before being joined to the zones that use them, so a site or
neighbour shared by many zones is processed only once.
"""
