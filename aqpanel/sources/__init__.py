"""Readers for delivered manifests, plain CSV rows and ZIP archives, and the panel built from them."""
