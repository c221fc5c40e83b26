"""Generic relational operators and the user-defined function surface."""
