"""Datasets for the operations dashboard. Rendering is handled by the page that loads them."""
