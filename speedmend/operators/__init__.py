"""Composable DataFrame transformations for each stage of the correction pipeline."""
