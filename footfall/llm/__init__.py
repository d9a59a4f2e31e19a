"""Text corpus preparation for language model training: filtering, deduplication, mixing, packing and storage.

Nothing else in footfall depends on this subpackage. See its README for an overview.
"""
