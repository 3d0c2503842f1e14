"""Readers and writers for the study's file formats. Paths may be on any file system shared across the cluster."""
