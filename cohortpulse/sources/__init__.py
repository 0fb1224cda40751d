"""Readers that turn raw study tables into typed observations, with rejects kept apart."""
