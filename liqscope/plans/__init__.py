"""Composed jobs: derive the result tables from the raw inputs and publish them."""
