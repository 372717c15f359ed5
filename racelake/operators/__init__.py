"""Relational operators that return exact results and stay parallel under heavy key skew."""
