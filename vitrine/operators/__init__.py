"""Composable DataFrame operators, grouped by domain."""
