"""Incrementally updated tables over streams of reads, alignments and variant calls."""
