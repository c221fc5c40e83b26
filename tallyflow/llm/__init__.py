"""Operators that turn raw web pages and documents into language-model training data."""
