"""DataFrame operators that remain exact and well distributed under key skew."""
