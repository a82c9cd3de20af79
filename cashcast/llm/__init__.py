"""Operators that turn raw text into training data, and the jobs that apply them to landed tables."""
