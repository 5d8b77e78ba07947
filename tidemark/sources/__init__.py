"""Readers and decoders for the raw inputs."""
