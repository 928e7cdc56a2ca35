"""Prepare a text corpus for language-model training: filter, deduplicate, score, pack and shard.

Nothing else in leadmill imports this package, so it can be left out of a deployment.
"""
