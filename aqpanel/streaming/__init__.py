"""Structured Streaming jobs: manifests and readings checked as they arrive, restart-safe."""
