"""Operators for preparing text corpora: each takes a DataFrame and returns one.

Documents are handled as whole texts. Functions that run inside tasks read the
Arrow buffers of a batch directly, a bounded slice at a time.
"""
