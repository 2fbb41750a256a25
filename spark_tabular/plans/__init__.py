"""Listing recipes, workflows and the batch jobs built from them."""
