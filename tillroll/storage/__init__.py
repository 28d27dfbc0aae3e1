"""Shared storage, checkpoints and atomic table updates."""
